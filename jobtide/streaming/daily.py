"""Daily ingest as a stream, with per-run aggregates maintained alongside the daily table.

State lives in two tables under ``root``:

* ``staging``: every received raw row, partitioned by ``(scrape_date, run, batch)``.
  A batch writes only its own ``batch`` partitions, so a replay overwrites them.
* ``daily``: the deduplicated rows, partitioned by ``(scrape_date, run)``.

For each micro-batch, the runs it touches are recomputed from all their staged
rows and their daily partitions replaced (dynamic partition overwrite). Rows of
a run that arrive late, after later runs, therefore still give exactly the
per-run dedup of the whole run. Aggregates registered with the stream (e.g.
technology counts) are kept per run the same way and summed on read.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide.operators import dedup
from jobtide.schemas import POSTINGS_RAW_COLUMNS, POSTINGS_RAW_SCHEMA
from jobtide.streaming.sources import run_available

log = logging.getLogger(__name__)

RUN = "run"
BATCH = "batch"
_POS = "__pos"
PART = ("scrape_date", RUN)
STAGING_SCHEMA = T.StructType(POSTINGS_RAW_SCHEMA.fields + [T.StructField(RUN, T.StringType()), T.StructField(BATCH, T.LongType())])
DAILY_SCHEMA = T.StructType(POSTINGS_RAW_SCHEMA.fields + [T.StructField(RUN, T.StringType())])

RunAggregate = Callable[[DataFrame], DataFrame]


def _run_key(df: DataFrame) -> DataFrame:
    return df.withColumn(RUN, F.date_format("run_at", "HHmmss"))


def _overwrite(df: DataFrame, path: str, partition_by) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def rows_of_runs(table: DataFrame, runs: DataFrame) -> DataFrame:
    """The rows of a table partitioned by run that belong to ``runs``.

    The list of runs is short and goes to the rows. Left to its size estimate, which
    follows the table it is read from, the join would shuffle every row of a large table.
    """
    return table.join(F.broadcast(runs), list(PART), "left_semi")


class DailyIngestStream:
    """foreachBatch handler maintaining the daily table (and optional per-run aggregates)."""

    def __init__(self, root: str, aggregates: dict[str, RunAggregate] | None = None, monthly: bool = False):
        self.root = root
        self.staging = f"{root}/staging"
        self.daily = f"{root}/daily"
        self.monthly = f"{root}/monthly" if monthly else None
        self.aggregates = aggregates or {}

    def aggregate_path(self, name: str) -> str:
        return f"{self.root}/agg_{name}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = _run_key(batch.select(*POSTINGS_RAW_COLUMNS)).withColumn(BATCH, F.lit(batch_id).cast("long"))
        # Arriving files hold few runs each, so their rows are staged as they come, without a shuffle.
        _overwrite(staged, self.staging, (*PART, BATCH))
        # The runs this batch touches select whole partitions of the tables they are joined to.
        staging = self.read_staging(spark)
        touched = staging.where(F.col(BATCH) == batch_id).select(*PART).distinct()
        if touched.isEmpty():
            return
        runs = rows_of_runs(staging, touched).select(*POSTINGS_RAW_COLUMNS)
        kept = dedup.cascade_keys(runs, order=("seq",), scope=("run_at",))
        _overwrite(_run_key(dedup.pick_rows(runs, kept, group="run_at")), self.daily, PART)
        log.info("batch %d written", batch_id)
        if self.aggregates:
            fresh = rows_of_runs(self.read_daily(spark), touched)
            for name, fn in self.aggregates.items():
                _overwrite(fn(fresh).hint("rebalance", *PART), self.aggregate_path(name), PART)
        if self.monthly:
            months = touched.select(F.year("scrape_date"), F.month("scrape_date")).distinct().collect()
            self._compact_months(spark, {(y, m) for y, m in months})

    def _compact_months(self, spark: SparkSession, touched_months) -> None:
        """Re-derive the monthly table for touched months; months before the newest are final.

        A month turns final once a later month's data has arrived; months that
        turned final in this batch get their final version even if untouched.
        """
        from jobtide.session import path_exists
        daily = self.read_daily(spark)
        latest = daily.agg(F.max("scrape_date")).first()[0]
        newest = (latest.year, latest.month)
        months = set(touched_months)
        for y, m in self._months_present(spark):
            key = f"{m:02d}-{y}"
            if (y, m) < newest and not path_exists(spark, f"{self.monthly}/month={key}/is_final=true"):
                months.add((y, m))
        if not months:
            return
        # All months in one plan: a partition filter on the months, the cascade scoped by month.
        ym = F.year("scrape_date") * 100 + F.month("scrape_date")
        rows = daily.where(ym.isin(*[y * 100 + m for y, m in months])).drop(RUN)
        rows = rows.withColumns({"month": F.date_format("scrape_date", "MM-yyyy"),
                                 "is_final": ym < F.lit(newest[0] * 100 + newest[1])})
        kept = dedup.cascade_keys(rows, scope=("month",))
        _overwrite(dedup.pick_rows(rows, kept, group="month"), self.monthly, ("month", "is_final"))

    def _months_present(self, spark: SparkSession):
        return [(r.y, r.m) for r in self.read_daily(spark).select(
            F.year("scrape_date").alias("y"), F.month("scrape_date").alias("m")).distinct().collect()]

    def read_monthly(self, spark: SparkSession) -> DataFrame:
        """The current monthly table: the final version of closed months, else the provisional one."""
        schema = T.StructType(POSTINGS_RAW_SCHEMA.fields + [T.StructField("month", T.StringType()),
                                                            T.StructField("is_final", T.BooleanType())])
        m = spark.read.schema(schema).parquet(self.monthly)
        finals = m.where("is_final").select("month").distinct()
        return m.where("is_final").unionByName(m.where(~F.col("is_final")).join(finals, "month", "left_anti"))

    def read_staging(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(STAGING_SCHEMA).parquet(self.staging)

    def read_daily(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(DAILY_SCHEMA).parquet(self.daily)

    def read_aggregate(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.aggregate_path(name))


def stream_daily_ingest(stream: DataFrame, root: str, aggregates: dict[str, RunAggregate] | None = None,
                        monthly: bool = False) -> DailyIngestStream:
    """Run the daily-ingest stream over everything available; returns the handler (for reading)."""
    handler = DailyIngestStream(root, aggregates, monthly)
    run_available(stream, handler, f"{root}/checkpoint")
    return handler


def per_run_counts(by: list[str], explode_col: str | None = None, out: str = "offers") -> RunAggregate:
    """Aggregate factory: rows per ``by`` values within each run (optionally over an exploded list)."""
    def fn(daily: DataFrame) -> DataFrame:
        src = daily
        if explode_col:
            # Before a plain explode Spark drops empty lists, and computes each list several times to do so.
            src = daily.select(*PART, *[c for c in by if c != explode_col],
                               F.posexplode_outer(explode_col).alias(_POS, explode_col)).where(F.col(_POS).isNotNull())
        return src.groupBy(*PART, *by).agg(F.count(F.lit(1)).alias(out))
    return fn


def summed(df: DataFrame, by: list[str], value: str = "offers") -> DataFrame:
    """Per-run aggregate rows summed over runs."""
    return df.groupBy(*by).agg(F.sum(value).cast("bigint").alias(value))
