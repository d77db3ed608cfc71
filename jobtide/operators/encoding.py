"""Encodings of the training table: first-seen integer codes and company tiers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.operators.joins import join_per_key


def first_seen_codes(df: DataFrame, column: str, order_col: str, out_col: str) -> DataFrame:
    """Code each row's value 0, 1, 2... in order of first appearance; null gets -1.

    Only the table of distinct values (with their first position) is ranked; it
    has one row per category, so the global ranking window runs over categories,
    not rows. The codes come back as one map, so the rows are not shuffled.
    """
    firsts = (df.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.min(order_col).alias("__first")))
    codes = firsts.select(column, (F.row_number().over(Window.orderBy("__first", column)) - 1)
                          .cast("int").alias(out_col))
    lookup = codes.agg(F.map_from_entries(F.collect_list(F.struct(column, out_col)))).scalar()
    return df.withColumn(out_col, F.coalesce(F.try_element_at(lookup, F.col(column)), F.lit(-1)).cast("int"))


def postings_per_value(df: DataFrame, column: str, out_col: str = "offers") -> DataFrame:
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(out_col))


def _truncate(x: Column) -> Column:
    # Round first so that 9.0000000001-style float noise truncates as intended.
    return F.floor(F.round(x, 9)).cast("int")


def count_thresholds(counts: DataFrame, count_col: str = "offers", tail: float = 0.025) -> DataFrame:
    """``lo_quantile, hi_quantile, lo, hi``: exact linear-interpolated quantiles of the counts.

    ``percentile`` keeps a value->frequency map per task, and the number of
    distinct posting counts is at most about sqrt(2 * postings), so the final
    merge stays small however many companies there are.
    """
    q = counts.agg(F.percentile(F.col(count_col), [tail, 1.0 - tail]).alias("q"))
    return q.select(F.col("q")[0].alias("lo_quantile"), F.col("q")[1].alias("hi_quantile"),
                    _truncate(F.col("q")[0]).alias("lo"), _truncate(F.col("q")[1]).alias("hi"))


def approx_count_thresholds(counts: DataFrame, count_col: str = "offers", tail: float = 0.025,
                            accuracy: int = 10_000) -> DataFrame:
    """The same thresholds from ``percentile_approx`` (rank error at most 1/accuracy).

    Each quantile is interpolated between the values of its two neighbouring
    ranks, which matters when there are few counts.
    """
    n = counts.count()
    places = [(n - 1) * q if n else 0 for q in (tail, 1.0 - tail)]
    ranks = [min((math.floor(p) + up + 0.5) / max(n, 1), 1.0) for p in places for up in (0, 1)]
    v = counts.agg(F.percentile_approx(F.col(count_col), ranks, accuracy).alias("v")).select(
        *[(F.col("v")[2 * i] + (F.col("v")[2 * i + 1] - F.col("v")[2 * i]) * (p - math.floor(p))).cast("double").alias(name)
          for i, (p, name) in enumerate(zip(places, ("lo_quantile", "hi_quantile"), strict=True))])
    return v.select("lo_quantile", "hi_quantile", _truncate(F.col("lo_quantile")).alias("lo"),
                    _truncate(F.col("hi_quantile")).alias("hi"))


def tier_of(n: Column, lo: Column, hi: Column) -> Column:
    """2 when n >= hi, else 0 when n <= lo, else 1; unknown n is 1."""
    return F.when(n.isNull(), 1).when(n >= hi, 2).when(n <= lo, 0).otherwise(1).cast("int")


def company_tiers(df: DataFrame, company_col: str = "company", out_col: str = "company_tier",
                  tail: float = 0.025) -> DataFrame:
    """Add the posting-count tier of each row's company (thresholds from ``count_thresholds``).

    The thresholds are a one-row scalar subquery; the per-company counts join
    back on the company (a null company matches nothing and gets tier 1), in a way that
    lets Spark split an employer with most of the rows over several tasks.
    """
    counts = postings_per_value(df, company_col, "__n")
    th = count_thresholds(counts, "__n", tail).select(F.struct("lo", "hi")).scalar()
    return (join_per_key(df, counts, company_col)
            .withColumn(out_col, tier_of(F.col("__n"), th["lo"], th["hi"])).drop("__n"))
