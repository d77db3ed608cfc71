"""Fixed-point embeddings, as the vector operators take them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.common import CHUNK_BYTES


def fixed_point(df: DataFrame, id_col: str, vector_col: str, scale: int, offset: int = 0, label_col: str | None = None) -> DataFrame:
    """``id, vector`` (and ``label``): each entry ``c`` as the whole number ``floor(scale * c) + offset``.

    Rows without an id, vector or label, and rows whose vector holds a null or
    non-finite entry, take no part. Nor do vectors of another length than the most common one
    (the longer, if two are equally common). Of rows repeated under one id the
    smallest by label and vector counts. Other columns are ignored.
    """
    named = [F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")]
    if label_col:
        named.append(F.col(label_col).alias("label"))
    whole = df.select(*named).dropna().where(
        "size(vector) > 0 AND forall(vector, c -> c IS NOT NULL AND abs(c) < double('infinity'))")
    usual = whole.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    entry = F.transform("vector", lambda c: (F.floor(c * scale) + offset).cast("long")).alias("vector")
    rows = whole.where(F.size("vector") == (usual.n if usual else 0)).select(*(c for c in whole.columns if c != "vector"), entry)
    rest = ["label", "vector"] if label_col else ["vector"]
    return rows.groupBy("id").agg(F.min(F.struct(*rest)).alias("row")).select("id", "row.*")


def matrices(batch: pa.RecordBatch, column: str = "vector", most: int | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Runs of consecutive vectors of equal length as matrices: the first row's number and the rows."""
    values = batch.column(column).flatten().to_numpy(zero_copy_only=False)
    if len(values):
        rows = values.reshape(batch.num_rows, -1)
        step = max(1, most or CHUNK_BYTES // (8 * rows.shape[1]))
        for i in range(0, len(rows), step):
            yield i, rows[i:i + step]
