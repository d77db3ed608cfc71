"""Fingerprints, near duplicates, repeats and token counts against plain re-computations."""

import hashlib
import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from jobtide.llm import fingerprints, repeats, simhash, token_counts
from tests.llm.helpers import documents, odd_texts, prose


def _simhash(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    votes = [sum((xxhash.xxh64_intdigest(g, 42) >> b) & 1 for g in grams) for b in range(64)]
    return sum(1 << b for b in range(64) if votes[b] * 2 > len(grams))


def test_near_duplicates_equal_brute_force(spark):
    texts = odd_texts()
    fps = [_simhash(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(fps):
            for j, b in enumerate(fps):
                if (a ^ b).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    out = {r.id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [int(out[i].fingerprint, 16) for i in range(len(texts))] == fps
    assert [out[i].component for i in range(len(texts))] == group


@pytest.mark.parametrize("max_bits", [0, 1, 3, 4])
def test_links_miss_no_close_pair(spark, max_bits):
    rng = random.Random(max_bits)
    base = [rng.getrandbits(64) for _ in range(6)]
    close = {b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 5))) for b in base for _ in range(25)} | {0, 2 ** 64 - 1}
    fps = [int(np.uint64(v).astype(np.int64)) for v in sorted(close)]
    table = spark.createDataFrame(list(enumerate(fps)), "id long, fp long")
    found = {tuple(sorted(r)) for r in simhash.links(table, max_bits).collect()}
    bits = [v % 2 ** 64 for v in fps]
    assert found == {(j, i) for i in range(len(fps)) for j in range(i) if (bits[i] ^ bits[j]).bit_count() <= max_bits}


def test_repeats_equal_a_scan_of_all_strings(spark):
    rng = random.Random(4)
    shared = [prose(rng, 30) for _ in range(4)]
    texts = [*odd_texts(2), *[f"{prose(rng, 20)} {rng.choice(shared)[rng.randint(0, 60):]} {prose(rng, 9)}" for _ in range(60)],
             "ab" * 80, "b" + "ab" * 60, shared[0][:50], shared[0][:49]]
    seen, want = set(), []
    for t in texts:
        b = (t or "").encode()
        own = [b[i:i + 50] for i in range(len(b) - 49)]
        gone = bytearray(len(b))
        for i, s in enumerate(own):
            if s in seen:
                gone[i:i + 50] = b"\1" * 50
        seen.update(own)
        kept = bytes(c for c, g in zip(b, gone, strict=True) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want.append((len(b), sum(gone), spans, kept, hashlib.sha256(kept).hexdigest()))
    out = repeats.without_repeats(documents(spark, texts).repartition(5)).orderBy("id").drop("id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept), r.kept_sha256) for r in out] == want


def test_token_counts_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*odd_texts(3), "aaaa aaa", "  don't\n\n x", "<|endoftext|>a<|endoftext|>", "漢字 ½   é 🙂"]
    own = Tokenizer.from_file(path)
    want = [(len((t or "").encode()), len(own.encode(t or "", add_special_tokens=False).ids)) for t in texts]
    out = token_counts.token_counts(documents(spark, texts), path).orderBy("id").collect()
    assert [(r.n_bytes, r.n_tokens) for r in out] == want


def test_fingerprints_estimate_shared_shingles(spark):
    rng = random.Random(6)
    texts = [*odd_texts(6), *[prose(rng, 300) for _ in range(12)]]
    texts += [f"{t[:len(t) // 2]} {prose(rng, 150)}" for t in texts[-12:]]

    def grams(t):
        words = (t or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}

    sigs = documents(spark, texts).select("doc_id", fingerprints.signature(F.col("text")).alias("s"))
    sigs = sigs.withColumn("p", fingerprints.packed(F.col("s")))
    packed = {r.doc_id: r.p for r in sigs.collect()}
    assert packed[0] == packed[43] == packed[44] and packed[40] == packed[41] and len(packed[0]) == 256
    pairs = sigs.alias("a").join(sigs.alias("b"), F.expr("a.doc_id < b.doc_id")).select(
        F.col("a.doc_id").alias("i"), F.col("b.doc_id").alias("j"), fingerprints.likeness(F.col("a.s"), F.col("b.s")).alias("x"))
    off = [r.x - len(grams(texts[r.i]) & grams(texts[r.j])) / len(grams(texts[r.i]) | grams(texts[r.j])) for r in pairs.collect()]
    assert max(map(abs, off)) < 0.2 and abs(float(np.mean(off))) < 0.01


def test_empty_tables(spark):
    none = documents(spark, [])
    assert simhash.near_duplicates(none).count() == 0
    assert repeats.without_repeats(none).count() == 0
    assert token_counts.token_counts(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0
