"""Deterministic keep-first deduplication.

"First" is defined by an explicit order (never by file or partition order), and
null key parts are equal to each other, as window partitions treat them.

Every pass is ``row_number() over (partition by scope, key order by ord) = 1``.
Spark plans that as a *partial* WindowGroupLimit before the shuffle, so each map
task forwards at most one row per key: a hot key (all rows without a URL, one
large employer) costs one row per task in the exchange, not a third of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.schemas import CONTENT_KEY, MERGE_KEY, RAW_ORDER, URL_KEY

_RN, _KEPT, _BLOCK = "__rn", "__kept", "__block"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column] = RAW_ORDER,
               scope: Sequence[str | Column] = ()) -> DataFrame:
    """Keep the first row (by ``order``) of every ``scope`` + ``keys`` group."""
    w = Window.partitionBy(*_cols(scope), *_cols(keys)).orderBy(*_cols(order))
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


#: Rows of a group that one task writes, at most about as many.
BLOCK_ROWS = 100_000


def pick_rows(df: DataFrame, kept: DataFrame, group: str | None = None) -> DataFrame:
    """For each row of ``kept`` one row of ``df`` with the same values in the columns of ``kept`` (null equal to null).

    So a pass can run on key columns alone, and whole rows are shuffled only once.
    ``group`` names a column of ``kept``. Rows of a group then come out in few tasks,
    each with up to about ``BLOCK_ROWS`` of them, and a write partitioned by the group
    needs no further shuffle. Counting the largest group runs a small job.
    """
    on = [F.col(c) for c in kept.columns]
    rows = df.withColumn(_KEPT, F.lit(False)).unionByName(kept.withColumn(_KEPT, F.lit(True)), allowMissingColumns=True)
    if group:
        largest = df.groupBy(group).count().agg(F.max("count")).first()[0] or 0
        rows = rows.withColumn(_BLOCK, F.pmod(F.xxhash64(*on), F.lit(largest // BLOCK_ROWS + 1))).repartition(group, _BLOCK)
        on.append(F.col(_BLOCK))
    # A kept key is sorted right before the rows that have it, so the row after it is the one to take.
    follows = F.lag(_KEPT).over(Window.partitionBy(*on).orderBy(F.col(_KEPT).desc()))
    return rows.withColumn(_RN, follows).where(F.col(_RN) & ~F.col(_KEPT)).select(df.columns)


def dedup_by_url(df: DataFrame, order=RAW_ORDER, scope=()) -> DataFrame:
    return keep_first(df, URL_KEY, order, scope)


def dedup_by_content(df: DataFrame, order=RAW_ORDER, scope=()) -> DataFrame:
    return keep_first(df, CONTENT_KEY, order, scope)


def dedup_cascade(df: DataFrame, order=RAW_ORDER, scope=()) -> DataFrame:
    """URL pass, then content pass over its survivors. The passes do not commute."""
    return dedup_by_content(dedup_by_url(df, order, scope), order, scope)


def cascade_keys(df: DataFrame, order=RAW_ORDER, scope=()) -> DataFrame:
    """The cascade on its own columns only, which ``pick_rows`` turns into whole rows."""
    return dedup_cascade(df.select(*dict.fromkeys([*scope, *order, *URL_KEY, *CONTENT_KEY])), order, scope)


def dedup_per_run(df: DataFrame) -> DataFrame:
    """The daily rule: the cascade within each collection run, in seq order."""
    return dedup_cascade(df, order=("seq",), scope=("run_at",))


def dedup_daily_then_monthly(df: DataFrame, month_col: str = "month") -> DataFrame:
    """Cascade per run, then again per calendar month of ``scrape_date`` in collection order."""
    daily = dedup_per_run(df)
    monthly = daily.withColumn(month_col, F.date_format("scrape_date", "yyyy-MM"))
    return dedup_cascade(monthly, order=RAW_ORDER, scope=(month_col,))


def adaptive_key(columns: Sequence[str], preferred: Sequence[str] = MERGE_KEY) -> tuple[str, ...]:
    """(id, job_url) when both exist, else id alone, else no key (no dedup)."""
    if all(c in columns for c in preferred):
        return tuple(preferred)
    if preferred[0] in columns:
        return (preferred[0],)
    return ()


def dedup_adaptive(df: DataFrame, file_col: str | None = "run_at", within_order=("seq",),
                   overall_order=RAW_ORDER) -> DataFrame:
    """Keep-first on the adaptive key, per file first and then over all files."""
    key = adaptive_key(df.columns)
    if not key:
        return df
    per_file = keep_first(df, key, within_order, scope=(file_col,) if file_col else ())
    return keep_first(per_file, key, overall_order)


def distinct_by(df: DataFrame, key: str = "seq") -> DataFrame:
    """One row per value of a column whose equal values mark exact copies."""
    return df.dropDuplicates([key])


def counted_rows_to_keep(df: DataFrame, run_col: str = "run_at") -> DataFrame:
    """``run_col, seq, rows, urls`` of each row that the cascade keeps within its run.

    ``rows`` and ``urls`` count the rows and distinct URLs that it stands for, so
    summing them over a run tells what each pass removed without another scan.
    """
    first = F.min(F.struct("seq", *CONTENT_KEY)).alias("first")
    by_url = df.groupBy(run_col, *URL_KEY).agg(first, F.count(F.lit(1)).alias("n")).select(run_col, "first.*", "n")
    return (by_url.groupBy(run_col, *CONTENT_KEY)
            .agg(F.min("seq").alias("seq"), F.sum("n").alias("rows"), F.count(F.lit(1)).alias("urls"))
            .select(run_col, "seq", "rows", "urls"))


def run_audit(df: DataFrame, kept: DataFrame | None = None, run_col: str = "run_at") -> DataFrame:
    """Rows per run before dedup, after the URL pass and after the content pass.

    Keep-first leaves exactly one row per distinct key, so the URL pass keeps
    as many rows as the run has distinct URLs (null counted once): a grouped
    distinct with partial aggregation. The content pass is the cascade itself,
    or the rows in ``kept`` if the caller has its result already.
    No step ranks all rows of a key, so a hot key never lands whole in one task.
    """
    rows = df.groupBy(run_col).agg(F.count(F.lit(1)).alias("rows"))
    after_url = (df.groupBy(run_col, *URL_KEY).agg(F.lit(1).alias("__one"))
                 .groupBy(run_col).agg(F.count(F.lit(1)).alias("after_url")))
    if kept is None:
        kept = dedup_cascade(df.select(run_col, "seq", *URL_KEY, *CONTENT_KEY), order=("seq",), scope=(run_col,))
    after_content = (kept
                     .groupBy(run_col).agg(F.count(F.lit(1)).alias("after_content")))
    return (rows.join(after_url, run_col, "left").join(after_content, run_col, "left")
            .select(run_col, "rows",
                    F.coalesce("after_url", F.lit(0)).cast("bigint").alias("after_url"),
                    F.coalesce("after_content", F.lit(0)).cast("bigint").alias("after_content"))
            .withColumn("removed", F.col("rows") - F.col("after_content")))
