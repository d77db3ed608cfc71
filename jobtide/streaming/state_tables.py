"""Streams that grow a base table (the master, the geo cache) by batch-keyed delta partitions.

The base table is only read. Batch ``k`` writes the partition ``batch=k`` of a
delta table, so a replayed batch recomputes and overwrites the same partition:
nothing is inserted twice, and the table being read is never overwritten. The
master's deltas hold candidates, the first row per key of each batch; reading
keeps the first of all batches in collection order, so the split into batches
and the order of arrival don't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide.operators import geo, merge
from jobtide.operators.dedup import keep_first
from jobtide.schemas import GEO_CACHE_SCHEMA, MERGE_KEY, RAW_ORDER
from jobtide.session import path_exists
from jobtide.streaming.sources import run_available

BATCH = "batch"


class DeltaTable:
    def __init__(self, spark: SparkSession, base: DataFrame, path: str, schema: T.StructType):
        self.spark, self.base, self.path = spark, base, path
        self.schema = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])

    def deltas(self, except_batch: int | None = None) -> DataFrame | None:
        if not path_exists(self.spark, self.path):
            return None
        d = self.spark.read.schema(self.schema).parquet(self.path)
        return d if except_batch is None else d.where(F.col(BATCH) != except_batch)

    def current(self, except_batch: int | None = None) -> DataFrame:
        d = self.deltas(except_batch)
        return self.base if d is None else self.base.unionByName(d.drop(BATCH), allowMissingColumns=True)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        (rows.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(self.path))


def stream_master_append(stream: DataFrame, master: DataFrame, root: str) -> DataFrame:
    """Fold arriving files (one per run) into the master; rows already present win."""
    table = DeltaTable(master.sparkSession, master, f"{root}/inserted", stream.schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(merge.inserted_rows(master, batch, order=RAW_ORDER), batch_id)

    run_available(stream, handle, f"{root}/checkpoint")
    candidates = table.deltas()
    if candidates is None:
        return master
    return master.unionByName(keep_first(candidates.drop(BATCH), MERGE_KEY), allowMissingColumns=True)


def stream_geo_cache_fill(stream: DataFrame, cache: DataFrame, gazetteer: DataFrame, root: str) -> DataFrame:
    """Resolve every location the cache has not seen yet, once, as postings stream in."""
    table = DeltaTable(cache.sparkSession, cache.select(*geo.CACHE_COLUMNS), f"{root}/entries", GEO_CACHE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = table.current(except_batch=batch_id)
        misses = geo.cache_misses(batch, known)
        table.write_batch(geo.resolve(misses, gazetteer).select(*geo.CACHE_COLUMNS), batch_id)

    run_available(stream, handle, f"{root}/checkpoint")
    return table.current().select(*geo.CACHE_COLUMNS)
