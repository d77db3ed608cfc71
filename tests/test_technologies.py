"""Technology stacks and dictionary candidates against plain re-computations."""

import itertools
from collections import Counter

import regex

from jobtide.functions.text import TOKEN_PATTERN
from jobtide.operators import reports, tagging
from jobtide.plans import queries
from jobtide.sources.tables import master_postings


def test_unlisted_terms_stand_next_to_known_ones(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    terms = {r.term: r.case_sensitive for r in queries.tech_dictionary(spark, base).collect()}
    stops = {r.word for r in spark.read.parquet(f"{base}/stop_words.parquet").collect()}
    folded = {t for t, exact in terms.items() if not exact}

    def known(token):
        return terms.get(token, False) or token.lower() in folded

    listed, named = Counter(), Counter()
    for row in master_postings(spark, base).select("description").collect():
        text = row.description or ""
        found, beside = list(regex.finditer(TOKEN_PATTERN, text)), set()
        for a, b in itertools.pairwise(found):
            if regex.fullmatch(r"\s*[,/]\s*", text[a.end():b.start()]):
                beside |= {x.lower() for x, y in ((a[0], b[0]), (b[0], a[0])) if known(y) and not known(x)}
        listed.update(beside)
        named.update({t[0].lower() for t in found})
    want = {(t, n, named[t]) for t, n in listed.items() if t not in stops and t not in tagging.BLOCKED_TERMS}
    assert {(r.term, r.listed, r.named) for r in queries.unlisted_technologies(spark, base).collect()} == want and want


def test_stacks_are_all_frequent_sets(spark):
    lists = [["a", "b", "c", "d"]] * 12 + [["a", "b", "c"]] * 3 + [["a", "d"]] * 40 + [["b", "c", "d"]] * 9 + [None]
    df = spark.createDataFrame([(t, "entry level" if i % 2 else None) for i, t in enumerate(lists)],
                               "technologies array<string>, job_level string")
    got = {tuple(r.stack): (r.offers, r.entry_offers) for r in reports.technology_stacks(df).collect()}
    want = {}
    for size in (3, 4):
        for stack in itertools.combinations("abcd", size):
            rows = [i for i, t in enumerate(lists) if t and set(stack) <= set(t)]
            if len(rows) >= 10 and 20 * len(rows) >= len(lists) - 1:
                want[stack] = (len(rows), sum(i % 2 for i in rows))
    assert got == want and len(want) == 5
    assert reports.technology_stacks(df.limit(5)).count() == 0
