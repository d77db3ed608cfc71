"""Corpus jobs over a folder of Parquet tables, each taking ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm import decontamination, line_templates, mixing, quality_rules, repeats, setsketch, simhash, subword_lattice, token_counts, warc, whitening
from jobtide.llm.common import written
from jobtide.session import Scratch
from jobtide.sources.tables import read_table

#: Longest text, in tokens, that training sequences hold.
TOKEN_LIMIT = 512


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints lie within three bits of each other."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "fingerprint", F.col("component").alias("component_id"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's tokens, so that texts over the sequence limit can be split before training."""
    counts = token_counts.token_counts(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens",
                         (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all sources by weight to one and a half times their words, repeating no document more than twice."""
    return mixing.mix(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files, read the files back and list what each record holds."""
    scratch = Scratch(spark, "archive")
    warc.write_archives(read_table(spark, folder, "pages"), scratch.path("files"))
    page = "CAST(substring_index({}, ':', -1) AS BIGINT)"
    read = written(warc.read_archives(spark, scratch.path("files")).select(
        F.expr(page.format("record_id")).alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), "record_type", F.expr(page.format("refers_to")).alias("refers_to")),
        scratch, "records").distinct()
    stored = read.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("b"), F.col("payload_digest").alias("d"))
    return read.join(stored, "refers_to", "left").select(
        "page_id", F.coalesce("payload_bytes", "b").alias("payload_bytes"),
        F.coalesce("payload_digest", "d").alias("payload_digest"), "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find benchmark items inside documents, so that no model trains on what it is tested with."""
    found = decontamination.leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines whose template recurs across documents, such as licence notes and navigation."""
    docs = read_table(spark, folder, "documents")
    cleaned = line_templates.drop_lines(docs.select("doc_id", "text", F.size(F.split("text", "\n")).alias("n_lines")),
                                        line_templates.recurring_lines(docs))
    left = F.when(F.col("text") == "", 0).otherwise(F.size(F.split("text", "\n")))
    return cleaned.select("doc_id", "text", "n_lines", left.alias("n_kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with rules learnt from two thirds of the ids; the last third is held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality_rules.learn(docs, labels.where(~held_out))
    return quality_rules.scored(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model learnt from six sevenths of the ids; the last seventh is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = subword_lattice.score(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"),
                                   trained=~held_out, group=F.col("lang"))
    return scores.select(F.col("id").alias("doc_id"), (~F.col("trained")).alias("held_out"),
                         *[c for c in scores.columns if c not in ("id", "trained")])


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Cut out of every document the 50-byte strings that a document with a smaller id holds."""
    cut = repeats.without_repeats(read_table(spark, folder, "documents"))
    return cut.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Project all embeddings on their eight strongest components, uncorrelated and of unit variance."""
    rows = whitening.whitened(read_table(spark, folder, "embeddings"), components=8, scale=1024, offset=100_000)
    return rows.select(
        F.col("id").alias("vec_id"), "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error",
        F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "on")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "on.whitened", "on.explained", "identity_error")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share four fifths of their word pairs; the one with the smallest id of each group is kept."""
    found = setsketch.near_duplicates(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))
