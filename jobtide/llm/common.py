"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.session import Scratch

#: Texts are handed to array code in groups of about this many bytes, so that
#: a worker's memory depends on the longest text and not on the batch.
CHUNK_BYTES = 4_000_000


def id_and_bytes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, text``: the text as UTF-8 bytes, null as empty. Other columns are left out, whatever their names."""
    return docs.select(F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))


def chunks(batch: pa.RecordBatch, column: int = 1, size: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of consecutive values of a binary column: the first row's number and the values."""
    values, held, first = [], 0, 0
    for i, v in enumerate(batch.column(column)):
        b = v.as_py() or b""
        if values and held + len(b) > size:
            yield first, values
            values, held, first = [], 0, i
        values.append(b)
        held += len(b)
    if values:
        yield first, values


#: Makes Spark drop a query's shuffle files when the query ends, not when the driver happens to collect its garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """The rows written to the job's shared folder and read back.

    Later steps survive lost executors and reuse the rows, so the shuffle files
    behind them are no longer needed and are dropped.
    """
    path, conf = scratch.path(name), df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
