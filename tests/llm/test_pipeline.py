"""The corpus pipeline's stages on a small folder of tables."""

import random

import corpus_pipeline
from jobtide.sources.tables import read_table
from tests.llm.helpers import documents, prose


def test_stages_keep_the_columns_and_take_effect(spark, data_dir, tmp_dir):
    folder = f"{data_dir}/odd"
    docs = first = read_table(spark, folder, "documents")
    sizes = [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{tmp_dir}/{i}")
        docs = spark.read.parquet(f"{tmp_dir}/{i}")
        assert docs.columns == [*first.columns, *["copies"] * (i == 4)]
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] == sizes[2] > sizes[3] > sizes[4] > sizes[5] > 0


def test_mix_keeps_rows_without_an_id_and_does_not_multiply_repeated_ones(spark):
    rng = random.Random(13)
    docs = documents(spark, [prose(rng, 20) for _ in range(12)]).selectExpr(
        "CASE WHEN doc_id < 4 THEN NULL WHEN doc_id < 8 THEN 4 ELSE doc_id END AS doc_id", "text", "source")
    out = corpus_pipeline.mix_sources(spark, docs, "").collect()
    # One and a half times the words of twelve equally long documents.
    assert sum(r.copies for r in out) == 18 and len({r.text for r in out}) == len(out) == 12


def test_stages_bear_odd_rows_and_clashing_names(spark, data_dir):
    texts = [None, "", "a text without an id", "a text of its own", "a text of its own"]
    docs = documents(spark, texts).selectExpr(
        "IF(doc_id = 2, NULL, least(doc_id, 3)) AS doc_id", "text", "lang", "source", "n_chars", "id", "value",
        "5 AS copies", "'x' AS size", "'x' AS row", "'x' AS line", "'x' AS component", "'x' AS fingerprint")
    for rows in docs, docs.limit(0):
        left = {name: stage(spark, rows, f"{data_dir}/odd") for name, stage in corpus_pipeline.STAGES}
        assert all(sorted(out.columns) == sorted(docs.columns) for out in left.values())
        kept = {name: sorted((r.text or "" for r in out.collect())) for name, out in left.items()}
        every = sorted(t or "" for t in texts) if rows is docs else []
        assert kept["line dedup"] == kept["benchmark decontamination"] == every
        assert set(kept["source mix"]) == {t for t in every if t}


def test_an_empty_table_gives_an_empty_corpus(spark, data_dir, tmp_dir):
    for name in "documents", "labels", "benchmark":
        read_table(spark, f"{data_dir}/odd", name).limit(0).write.parquet(f"{tmp_dir}/{name}.parquet")
    assert corpus_pipeline.run(spark, tmp_dir).count() == 0
