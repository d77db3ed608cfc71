"""Near duplicates by set sketches against comparing all pairs."""

import random

import numpy as np
import pytest

from tests.llm.helpers import documents, odd_texts, prose
from jobtide.llm import queries, setsketch
from jobtide.sources.tables import read_table


def brute(texts):
    """Set sizes and smallest reachable ids, from plain sets of word pairs."""
    words = [(t or "").encode().lower().split() for t in texts.values()]
    sets = dict(zip(texts, [set(zip(w, w[1:], strict=False)) or set(w) for w in words], strict=True))
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and sets[a]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def near_copies(seed=4, copies=150):
    """Made-up copies of one text with words exchanged, some just inside and some just outside the limit."""
    rng = random.Random(seed)
    base = prose(rng, 120).split()
    out = []
    for _ in range(copies):
        words = list(base)
        for place in rng.sample(range(len(words)), rng.randint(1, 12)):
            words[place] = prose(rng, 1)
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize("cell", [1024, 10])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(setsketch, "CELL", cell)
    texts = dict(enumerate(odd_texts() + near_copies()))
    found = setsketch.near_duplicates(documents(spark, texts.values()).repartition(3)).collect()
    assert {r.id: (r.n_shingles, r.component) for r in found} == brute(texts) and len(found) == len(texts)


def test_missing_and_repeated_ids(spark):
    text = "uno dos tres cuatro"
    rows = [(5, text), (None, text), (5, "otra cosa"), (6, "otra  COSA"), (None, "sola"), (7, None)]
    found = setsketch.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id or 0, r.n_shingles, r.component or 0) for r in found) == [
        (0, 1, 0), (0, 3, 5), (5, 1, 5), (5, 3, 5), (6, 1, 5), (7, 0, 7)]
    assert setsketch.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sketches_merge_and_estimate_similarity():
    rng = np.random.default_rng(8)
    both, a, b = (rng.integers(1 << 62, size=n, dtype=np.uint64) for n in (800, 100, 100))
    x, y = np.append(both, a), np.append(both, b)
    assert (np.maximum(setsketch.sketch(x), setsketch.sketch(y)) == setsketch.sketch(np.union1d(x, y))).all()
    equal = np.array([(setsketch.sketch(x) == setsketch.sketch(y)).sum()])
    higher = np.array([(setsketch.sketch(x) > setsketch.sketch(y)).sum()])
    grid = np.linspace(0, 1, 101)
    likely = setsketch.log_likelihood(grid, higher, setsketch.REGISTERS - equal - higher, equal, np.array([0.5]))
    assert abs(grid[likely[0].argmax()] - 0.8) < 0.1


def test_similar_documents_query(spark, data_dir):
    out = queries.similar_documents(spark, f"{data_dir}/odd")
    assert dict(out.dtypes) == {"doc_id": "bigint", "n_shingles": "bigint", "component_id": "bigint", "kept": "boolean"}
    texts = {r.doc_id: r.text for r in read_table(spark, f"{data_dir}/odd", "documents").collect()}
    expected = brute(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out.collect()} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in out.collect())
