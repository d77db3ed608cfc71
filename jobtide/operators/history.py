"""The history of postings: which values each showed, from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.cleaning import missing_amount
from jobtide.schemas import MERGE_KEY

SHOWN = ("title", "company", "location", "job_level", "min_amount", "max_amount")
SPAN = ("first_seen", "last_seen", "sightings")


def posting_versions(sightings: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """One row per version: ``id, job_url, version``, the values shown, ``first_seen, last_seen, valid_to, sightings``.

    A version is a run of successive sightings with equal values (null equal to
    null, amounts of zero or NaN as null). ``sightings`` are postings with
    ``run_at``, ``source_rank`` and ``seq``, which order them. An existing ``history``
    is extended: its versions come before all sightings, and its latest ones may go on.
    """
    values = [missing_amount(F.col(c)).alias(c) if c.endswith("amount") else F.col(c) for c in SHOWN]
    spans = sightings.select(*MERGE_KEY, F.struct(*values).alias("shown"), F.col("run_at").alias("first_seen"), F.col("run_at").alias("last_seen"),
                             F.lit(1).cast("long").alias("sightings"), F.lit(None).cast("int").alias("known"), "source_rank", "seq")
    if history is not None:
        spans = spans.unionByName(history.select(*MERGE_KEY, F.struct(*SHOWN).alias("shown"), *SPAN, F.col("version").alias("known")),
                                  allowMissingColumns=True)
    order = Window.partitionBy(*MERGE_KEY).orderBy(F.col("known").asc_nulls_last(), "first_seen", "source_rank", "seq")
    starts = F.lag("shown").over(order).eqNullSafe(F.col("shown"))
    numbered = spans.withColumn("starts", (~starts).cast("int")).withColumn("version", F.sum("starts").over(order).cast("int"))
    versions = numbered.groupBy(*MERGE_KEY, "version").agg(
        F.first("shown").alias("shown"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("sightings").alias("sightings"))
    follows = F.lead("first_seen").over(Window.partitionBy(*MERGE_KEY).orderBy("version"))
    return versions.withColumn("valid_to", follows).select(*MERGE_KEY, "version", "shown.*", "first_seen", "last_seen", "valid_to", "sightings")
