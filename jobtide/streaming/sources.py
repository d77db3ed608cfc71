"""Streaming sources of collected postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtide.schemas import POSTINGS_RAW_SCHEMA


def posting_files_stream(spark: SparkSession, path: str, glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of postings under ``path`` as a stream, with the declared schema."""
    r = spark.readStream.schema(POSTINGS_RAW_SCHEMA)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(path)


def run_available(stream: DataFrame, batch_fn, checkpoint: str) -> None:
    """Process everything available now through ``batch_fn(df, batch_id)``, then stop."""
    q = (stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
