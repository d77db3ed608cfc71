"""Joins that hold when one key has most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_per_key(rows: DataFrame, per_key: DataFrame, *keys: str, how: str = "left") -> DataFrame:
    """Join of rows with a table that was aggregated by ``keys``.

    An aggregate leaves the shuffle dealt by its key, and a plain join would read
    it as it is. Adaptive execution can't split such a join, so all rows of a
    dominant key would land in one task. Joining on a hash of the key as well asks for
    a shuffle of its own for the aggregate, which has one row per key, and leaves both
    sides free to be split.
    """
    mark = F.crc32(F.concat(*[F.col(k).cast("string") for k in keys]))
    return (rows.withColumn("__mark", mark).join(per_key.withColumn("__mark", mark), [*keys, "__mark"], how)
            .select(*rows.columns, *[c for c in per_key.columns if c not in keys]))
