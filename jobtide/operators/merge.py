"""Insert-if-absent merge of collection files into the master table.

Order of precedence: master rows first (by ``master_seq``), then files in
``run_at`` order, each file in ``seq`` order. Inside each file the first row per
(id, job_url) is offered; an offered row is inserted only when its key is
neither in the master nor in an earlier file. Null key parts equal each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.operators.dedup import adaptive_key, keep_first


def _null_safe_on(left: DataFrame, right: DataFrame, key) -> F.Column:
    cond = None
    for k in key:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def offered_rows(new: DataFrame, file_col: str = "run_at", within_order=("seq",)) -> DataFrame:
    """First row per merge key inside each file."""
    key = adaptive_key(new.columns)
    return keep_first(new, key, within_order, scope=(file_col,)) if key else new


def offered_counts(new: DataFrame, file_col: str = "run_at") -> DataFrame:
    """Offered rows per file: keep-first leaves one row per distinct key, so count distinct keys."""
    key = adaptive_key(new.columns)
    if not key:
        return new.groupBy(file_col).agg(F.count(F.lit(1)).alias("offered"))
    return (new.groupBy(file_col, *key).agg(F.lit(1).alias("__one"))
            .groupBy(file_col).agg(F.count(F.lit(1)).alias("offered")))


def inserted_rows(master: DataFrame, new: DataFrame, file_col: str = "run_at",
                  within_order=("seq",), order=None) -> DataFrame:
    """New rows that the merge inserts: offered, first over all files, key absent from the master."""
    key = adaptive_key(new.columns)
    offered = offered_rows(new, file_col, within_order)
    if not key:
        return offered
    firsts = keep_first(offered, key, order or (file_col, *within_order))
    # The master is large and a run's new keys are few: first keep only master
    # keys that collide with new ones (a semi join whose small side adaptive
    # execution can broadcast, so the master is scanned once and not shuffled),
    # then drop the colliding new rows.
    mkeys = master.select(*key)
    fkeys = new.select(*key).distinct()
    present = mkeys.join(fkeys, _null_safe_on(mkeys, fkeys, key), "left_semi")
    return firsts.join(present, _null_safe_on(firsts, present, key), "left_anti")


def merge_into_master(master: DataFrame, new: DataFrame, file_col: str = "run_at",
                      within_order=("seq",), remove_duplicates: bool = True) -> DataFrame:
    """The new master: every master row, unchanged, followed by the inserted new rows.

    The master already holds one row per key (it is only ever grown by this
    merge), so its rows pass through without a shuffle. Columns are aligned by
    name; a column absent from a source is null for its rows. Without
    ``remove_duplicates`` every new row is inserted.
    """
    added = inserted_rows(master, new, file_col, within_order) if remove_duplicates else new
    return master.unionByName(added, allowMissingColumns=True)


def merge_audit(master: DataFrame, new: DataFrame, file_col: str = "run_at", within_order=("seq",)) -> DataFrame:
    """Per file: rows read, rows offered after in-file dedup, rows inserted."""
    rows = new.groupBy(file_col).agg(F.count(F.lit(1)).alias("rows"))
    offered = offered_counts(new, file_col)
    inserted = inserted_rows(master, new, file_col, within_order).groupBy(file_col).agg(
        F.count(F.lit(1)).alias("inserted"))
    return (rows.join(offered, file_col, "left").join(inserted, file_col, "left")
            .select(file_col, "rows", F.coalesce("offered", F.lit(0)).cast("bigint").alias("offered"),
                    F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted")))
