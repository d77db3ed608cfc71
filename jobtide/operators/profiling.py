"""Column profiles: fill counts, the sparse-column rule and value frequencies."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)


def fill_counts(df: DataFrame) -> DataFrame:
    """Long table ``column_name, non_null, rows`` from one aggregate pass over ``df``."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(F.col(f"`{c}`")).alias(f"n{i}")
                                                   for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    stack = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("non_null"))
                               for i, c in enumerate(df.columns)]))
    return wide.select(stack, F.col("__rows").alias("rows"))


def fill_profile(df: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Per column: non-null count, table rows, whether kept, and why it would be dropped.

    kept when ``non_null >= threshold * rows``; reason ``empty`` for no values,
    ``sparse`` for too few, else null.
    """
    counts = fill_counts(df)
    limit = F.lit(threshold) * F.col("rows")
    return counts.select(
        "column_name", "non_null", "rows",
        (F.col("non_null") >= limit).alias("kept"),
        F.when(F.col("non_null") == 0, "empty").when(F.col("non_null") < limit, "sparse").alias("reason"))


def drop_sparse_columns(df: DataFrame, threshold: float = 0.2, keep=()) -> tuple[DataFrame, dict]:
    """Drop columns below the fill threshold, except ``keep``; returns the report of dropped columns.

    The decision needs the data, so this runs one aggregate and fetches its
    single row (one count per column).
    """
    profile = fill_profile(df, threshold).collect()
    dropped = {"empty": [], "sparse": []}
    for r in profile:
        if not r.kept and r.column_name not in keep:
            dropped[r.reason].append(r.column_name)
    if dropped["empty"]:
        log.info("dropped empty columns: %s", dropped["empty"])
    if dropped["sparse"]:
        log.info("dropped sparse columns (< %.0f%% filled): %s", threshold * 100, dropped["sparse"])
    gone = set(dropped["empty"]) | set(dropped["sparse"])
    return df.select([c for c in df.columns if c not in gone]), dropped


def value_frequencies(df: DataFrame) -> DataFrame:
    """``column_name, value, rows`` for every string and boolean column, nulls not counted.

    The columns are unpivoted into one long stream and counted with a single
    aggregation (partial counts per task before the shuffle).
    """
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.BooleanType))]
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("kv")).select("kv.column_name", "kv.value").where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def value_counts(df: DataFrame, column: str, out_col: str = "offers") -> DataFrame:
    """Rows per non-null value of one column."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(out_col)))


def name_variants(df: DataFrame, column: str, out_key: str = "canonical") -> DataFrame:
    """Values that differ only by case, accents or spacing, grouped.

    Values are grouped under the ICU collation ``UNICODE_CI_AI`` (case- and
    accent-insensitive, composed and decomposed accents alike) after trimming
    and collapsing inner white space. Output, for groups of two or more
    distinct values: the group's most frequent value (ties: smallest), each
    value, its rows and the group's rows.
    """
    key = F.collate(F.regexp_replace(F.trim(F.col(column)), r"\s+", " "), "UNICODE_CI_AI")
    per_value = (df.where(F.col(column).isNotNull()).groupBy(key.alias("__k"), F.col(column).alias("value"))
                 .agg(F.count(F.lit(1)).alias("offers")))
    w = Window.partitionBy("__k")
    ranked = per_value.withColumns({
        "__variants": F.count(F.lit(1)).over(w),
        "group_offers": F.sum("offers").over(w).cast("bigint"),
        "__rank": F.row_number().over(w.orderBy(F.desc("offers"), F.asc("value")))})
    canon = ranked.where(F.col("__rank") == 1).select("__k", F.col("value").alias(out_key))
    return (ranked.where(F.col("__variants") > 1).join(canon, "__k")
            .select(out_key, "value", "offers", "group_offers"))
