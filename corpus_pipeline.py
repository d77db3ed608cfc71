"""Prepares a training corpus from the ``documents`` table in five stages.

Each stage takes ``(spark, docs, folder)``: what the stage before it kept, and
the folder with the tables that it looks things up in. Stages return the columns
of ``documents``; the last adds how often the mix repeats a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm import decontamination, line_templates, mixing, quality_rules, simhash
from jobtide.llm.common import written
from jobtide.session import Scratch
from jobtide.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules score below a half. A null text is scored as an empty one; repeated rows score alike."""
    model = quality_rules.learn(docs, read_table(spark, folder, "labels"))
    return quality_rules.scored(docs, model, score_col="quality score").where("`quality score` >= 0.5").drop("quality score")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that recur across documents. Every document stays, if with an empty text; null texts and those without an id stay as they are."""
    cut = line_templates.drop_lines(docs, line_templates.recurring_lines(docs))
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates. Documents without an id stay."""
    others = simhash.near_duplicates(docs).where("id != component").select(F.col("id").alias("doc_id"))
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item, repeated rows too. Null and empty texts contain none; documents without an id stay."""
    leaks = decontamination.leaks(docs, read_table(spark, folder, "benchmark")).select(F.col("id").alias("doc_id"))
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the source mix takes, with the number of ``copies`` it takes of each.

    That number replaces a column of the same name. Null and empty texts have no words to take and go.
    """
    # Ids may repeat or be missing. Written out, the rows keep the keys that they are numbered with.
    keyed = written(docs.withColumn("mixed row", F.monotonically_increasing_id()), Scratch(spark, "source-mix"), "rows")
    taken = mixing.mix(keyed, row_col="mixed row").where("copies > 0").select(F.col("row").alias("mixed row"), "copies")
    return keyed.drop("copies").join(taken, "mixed row").select(*[c for c in docs.columns if c != "copies"], "copies")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder, each written out before the next reads it."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_table(spark, folder, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, folder), scratch, f"stage-{i}")
    return docs
