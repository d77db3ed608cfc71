"""Line templates, likelihoods, archives, leaks, mixing and the quality rules on small made-up tables."""

import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobtide.llm import decontamination, line_templates, mixing, quality_rules, subword_lattice, warc
from tests.llm.helpers import documents, odd_texts, prose


def test_recurring_lines_are_dropped_and_copies_are_not(spark):
    rng = random.Random(1)
    notice = "Copyright {} by the authors of this page"
    texts = [f"{prose(rng, 40)}\n{notice.format(1990 + i)}\n{prose(rng, 30)}" for i in range(12)]
    copied = f"{prose(rng, 30)}\n{prose(rng, 25)}"
    texts += [copied] * 9 + [f"{copied}\n{prose(rng, 1)}" for _ in range(9)] + [None, "", "\n\n", notice]
    docs = documents(spark, texts)
    found = line_templates.recurring_lines(docs)
    assert {(r.id, r.line_no) for r in found.collect()} == {(i, 1) for i in range(12)}
    assert {r.template for r in found.collect()} == {notice.format("<*>")}
    out = line_templates.drop_lines(docs, found).orderBy("doc_id")
    assert out.columns == docs.columns
    want = [t if i >= 12 else "\n".join(t.split("\n")[::2]) for i, t in enumerate(texts)]
    assert [r.text for r in out.collect()] == want
    assert line_templates.recurring_lines(documents(spark, [])).count() == 0


def test_pages_that_share_header_and_footer_lose_both(spark):
    rng = random.Random(11)
    header, footer = prose(rng, 60), prose(rng, 100)
    for own in (10, 15, 20, 100):
        docs = documents(spark, [f"{header}\n{prose(rng, own)}\n{footer}" for _ in range(300)])
        assert {(r.id, r.line_no) for r in line_templates.recurring_lines(docs).collect()} == {(i, n) for i in range(300) for n in (0, 2)}


def test_recurring_lines_equal_a_count_over_documents(spark):
    rng = random.Random(14)
    pool = [prose(rng, rng.randint(3, 12)) for _ in range(40)]
    texts = []
    for _ in range(120):
        lines = [prose(rng, 30), *rng.choices(pool, [1 / (i + 1) for i in range(40)], k=3), prose(rng, 20), ""]
        rng.shuffle(lines)
        texts.append("\n".join(lines))
    holders = {p: sum(p in t.split("\n") for t in texts) for p in pool}
    want = {(i, n) for i, t in enumerate(texts) for n, line in enumerate(t.split("\n")) if holders.get(line, 0) >= 5}
    docs = documents(spark, [*texts, None, "", pool[0]])
    found = line_templates.recurring_lines(docs)
    assert {(r.id, r.line_no) for r in found.where("id < 120").collect()} == want and {0 < n < 5 for n in holders.values()} == {True, False}
    kept = {r.doc_id: r.text for r in line_templates.drop_lines(docs, found).collect()}
    assert all(kept[i] == "\n".join(x for n, x in enumerate(t.split("\n")) if (i, n) not in want) for i, t in enumerate(texts))


def test_copies_do_not_change_what_recurs(spark):
    rng = random.Random(12)
    passage = prose(rng, 60)
    texts = [f"{prose(rng, 80)}\n{passage}\n{prose(rng, 40)}" for _ in range(30)]

    def edited(text):
        words = text.split(" ")
        words[rng.randrange(len(words) - 1)] = "edited"
        return " ".join(words)

    first, _, last = texts[0].split("\n")
    near = [f"{edited(first)}\n{passage}\n{last}" for _ in range(400)]
    for held in (texts, texts + texts[:1] * 400, texts + near):
        found = line_templates.recurring_lines(documents(spark, held)).collect()
        assert {(r.id, r.line_no) for r in found} == {(i, 1) for i in range(len(held))}
    few = documents(spark, texts[:4] + near)
    assert line_templates.recurring_lines(few).count() == 0


def test_lattice_sums_over_all_segmentations():
    pieces = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"aba", b" ab"]
    weights = np.log(np.arange(1, 9) / 36)
    words = [b"a", b"abab", b"bbaab"]

    def ways(s):
        for cuts in itertools.product([0, 1], repeat=len(s) - 1):
            at = [0, *[i + 1 for i, c in enumerate(cuts) if c], len(s)]
            parts = [s[i:j] for i, j in itertools.pairwise(at)]
            if all(p in pieces for p in parts):
                yield parts, math.exp(sum(weights[pieces.index(p)] for p in parts))

    total, used = subword_lattice.Lattice(pieces, weights).solve(words, np.array([1.0, 2.0, 3.0]))
    expected = np.zeros(len(pieces))
    for word, n in zip(words, (1, 2, 3), strict=True):
        found = list(ways(b" " + word))
        whole = sum(p for _, p in found)
        for parts, p in found:
            for part in parts:
                expected[pieces.index(part)] += n * p / whole
    assert np.allclose(np.exp(total), [sum(p for _, p in ways(b" " + w)) for w in words])
    assert np.allclose(used, expected)


def test_likelihood_counts_and_prefers_seen_language(spark):
    rng = random.Random(3)
    texts = [*odd_texts(3), *[prose(rng, 80) for _ in range(150)], "q zx jjw qqx vvk", "ma re to"]
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    trained = F.col("doc_id") % 5 != 0
    out = {r.id: r for r in subword_lattice.score(documents(spark, texts), model, trained, F.col("lang")).collect()}
    words = [[*(t or "").translate({c: c + 32 for c in range(65, 91)}).encode().split(), b""] for t in texts]
    counts = {}
    for i, ws in enumerate(words):
        for w in ws if i % 5 else []:
            counts[w] = counts.get(w, 0) + 1
    n = sum(counts.values())
    for i, ws in enumerate(words):
        base = sum(math.log10((counts.get(w, 0) + 1) / (n + len(counts) + 1)) for w in ws)
        assert (out[i].n_tokens, out[i].n_known, out[i].train_tokens) == (len(ws), sum(w in counts for w in ws), n)
        assert out[i].base_score == pytest.approx(base) and out[i].score < 0
    assert out[len(texts) - 1].score / 4 > out[len(texts) - 2].score / 6
    assert subword_lattice.score(documents(spark, []), model, F.lit(True)).count() == 0


def test_long_words_cost_as_much_as_their_parts():
    tokens, kinds = np.array([100.0, 100.0]), np.array([30.0, 30.0])
    short, long, longer = subword_lattice.word_scores(np.zeros((3, 1)), np.array([-5.0, -2000.0, -4000.0]), 0.5, tokens, kinds)[:, 0]
    assert short - long == pytest.approx(1995) and long - longer == pytest.approx(2000)
    seen = subword_lattice.word_scores(np.array([[3.0]]), np.array([-2000.0]), 0.5, tokens, kinds)[0, 0]
    assert seen == pytest.approx(math.log((2.5 + 15.5 * 2.5 / 100.5) / 100.5))


def test_archives_round_trip(spark, tmp_dir):
    rng = random.Random(5)
    big = prose(rng, 4000)
    pages = [(1, "http://a.example/1", "<p>short</p>"), (2, None, "<p>short</p>"), (3, "http://a.example/\r\n3", big), (4, "u", big),
             (5, "u", None), (6, "u", ""), (7, "u", "WARC/1.1\r\n\r\n0\r\n\r\n" * 90), (8, "u", big[:-1]),
             (9, "http://a.example/WARC/9", "WARC/"), (10, "WARC/", "WARC/WARC/")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(table, f"{tmp_dir}/warc", segment_bytes=5000, records_per_file=3)
    out = {r.record_id: r for r in warc.read_archives(spark, f"{tmp_dir}/warc").collect()}
    assert len(out) == len(pages)
    for page, _, html in pages:
        r = out[f"urn:page:{page}"]
        if page == 3:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", "urn:page:4", None)
        else:
            assert r.record_type == "response" and bytes(r.payload) == (html or "").encode()


def test_an_archive_may_hold_more_records_than_a_batch(spark, tmp_dir):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        pages = spark.range(500).selectExpr("id AS page_id", "'u' AS url", "repeat(concat('WARC/', id), 40) AS html")
        warc.write_archives(pages.coalesce(1), f"{tmp_dir}/warc", segment_bytes=100)
        assert len([f for f in os.listdir(f"{tmp_dir}/warc") if f.endswith(".gz")]) == 1
        out = {r.record_id: bytes(r.payload).decode() for r in warc.read_archives(spark, f"{tmp_dir}/warc").collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert out == {f"urn:page:{i}": f"WARC/{i}" * 40 for i in range(500)}


@pytest.mark.parametrize("broken", [slice(0, -20), slice(3, None)])
def test_archives_that_break_off_fail(broken):
    archive = (warc.record("response", "urn:a", b"WARC/ text" * 9, "2026-01-01T00:00:00Z") + b"\r\n\r\n")[broken]
    with pytest.raises(ValueError):
        list(warc.parse_records(iter(archive.split(warc.MARK))))


def test_damaged_messages_have_no_payload(spark, tmp_dir):
    message = warc.HTTP_HEAD + b"Transfer-Encoding: chunked\r\n\r\n" + warc.chunked(b"x" * 100, 30)
    date = "2026-01-01T00:00:00Z"
    records = [warc.record("response", "urn:whole", message, date),
               warc.record("response", "urn:cut", message[:-40], date),
               warc.record("response", "urn:gap", message[:50], date, Segment_Number=1),
               warc.record("continuation", "urn:gap:3", message[90:], date, Segment_Number=3, Segment_Origin_ID="<urn:gap>",
                           Segment_Total_Length=len(message))]
    os.makedirs(f"{tmp_dir}/warc")
    with open(f"{tmp_dir}/warc/plain.warc", "wb") as f:
        f.write(b"".join(r + b"\r\n\r\n" for r in records))
    out = {r.record_id: r.payload for r in warc.read_archives(spark, f"{tmp_dir}/warc").collect()}
    assert out == {"urn:whole": bytearray(b"x" * 100), "urn:cut": None, "urn:gap": None}


def test_leaks_equal_exact_containment(spark):
    rng = random.Random(7)
    items = [prose(rng, n) for n in (5, 7, 12, 30, 60, 200)] + [None, "", "ma re"]
    texts = odd_texts(7)
    for item in items[:6]:
        words = item.split()
        texts += [f"{prose(rng, 900)} {item.upper()} {prose(rng, 900)}", f"{prose(rng, 50)} {' '.join(words[:len(words) // 2])}", item]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    out = {(r.id, r.item_id): r.containment for r in decontamination.leaks(documents(spark, texts), bench).collect()}
    grams = [set(decontamination.shingles((t or "").encode())) for t in texts]
    want = {}
    for j, item in enumerate(items):
        own = set(decontamination.shingles((item or "").encode()))
        want |= {(i, j): len(own & g) / len(own) for i, g in enumerate(grams) if own and len(own & g) >= 0.8 * len(own)}
    assert out == want and len(want) >= 12
    assert decontamination.leaks(documents(spark, []), bench).count() == 0
    assert decontamination.leaks(documents(spark, texts), bench.limit(0)).count() == 0


def test_budgets_are_met_to_the_word():
    rng = np.random.default_rng(2)
    for total in (3, 40, 20_000):
        sizes, counts = np.unique(rng.geometric(0.01, total), return_counts=True)
        words = int((sizes * counts).sum())
        for budget in {0, 1, words // 3, words // 2, words - 1, words, words + 5}:
            taken = mixing.fit(sizes, counts, budget, seed=1)
            got = int((taken * sizes).sum())
            assert (taken >= 0).all() and (taken <= counts).all() and got <= max(budget, 0)
            if total > 1000:
                assert got == min(budget, words)


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(8)
    texts = [*odd_texts(8), *[prose(rng, rng.randint(1, 200)) for _ in range(300)]]
    sources = [rng.choice(["b", "a", "é", None, "z"]) for _ in texts]
    docs = documents(spark, texts, sources)
    out = {r.id: r for r in mixing.mix(docs).collect()}
    sizes = [len((t or "").encode().split()) for t in texts]
    assert [out[i].size for i in range(len(texts))] == sizes
    order = sorted({s for s in sources if s is not None}) + [None]
    own = {s: sum(n for n, x in zip(sizes, sources, strict=True) if x == s) for s in order}
    left, weights, target = 1.5 * sum(sizes), {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, {}
    while full := [s for s in weights if left * weights[s] / sum(weights.values()) > 2 * own[s]]:
        for s in full:
            target[s] = 2 * own[s]
            del weights[s]
        left = 1.5 * sum(sizes) - sum(target.values())
    target |= {s: left * w / sum(weights.values()) for s, w in weights.items()}
    for s in order:
        mine = [out[i] for i, x in enumerate(sources) if x == s]
        assert mine[0].target == pytest.approx(target[s]) and mine[0].source_size == own[s]
        assert abs(sum(r.size * r.copies for r in mine) - target[s]) < 5 and max(r.copies for r in mine) <= 2
    assert {r.id: r for r in mixing.mix(docs.repartition(7)).collect()} == out
    assert mixing.mix(documents(spark, [])).count() == 0
    assert {r.copies for r in mixing.mix(documents(spark, [None, ""])).collect()} == {0}


def test_quality_rules_generalise(spark):
    rng = random.Random(9)
    bad = [lambda t: t.upper().replace(" ", "!! "), lambda t: " ".join(w + "***" for w in t.split()), lambda t: t.replace(" ", " | ")]
    texts = [prose(rng, rng.randint(20, 150)).capitalize() + "." for _ in range(600)]
    good = [int(i % 4 > 0) for i in range(600)]
    docs = documents(spark, [t if g else rng.choice(bad)(t) for t, g in zip(texts, good, strict=True)] + [None, ""])
    labels = spark.createDataFrame([*enumerate(good), (600, None), (9999, 1)], "doc_id long, quality int")
    model = quality_rules.learn(docs, labels.where("doc_id % 3 != 1"))
    out = quality_rules.scored(docs, model).collect()
    held = [r for r in out if r.doc_id % 3 == 1 and r.doc_id < 600]
    assert sum((r.score >= 0.5) == good[r.doc_id] for r in held) > 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in out) and len(out) == 602 and len(model.rules) < 60
    assert quality_rules.learn(docs, labels.limit(0)).score({}) is not None
