"""The master of postings as a versioned table: merges, and taking faulty runs back out.

Every merge adds a part with the inserted rows and never copies the master. Whether
a posting is known already is answered by the table's key index.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass, field
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide.operators import merge
from jobtide.operators.dedup import adaptive_key, keep_first, pick_rows
from jobtide.plans.jobs import read_collection_files
from jobtide.schemas import MASTER_SCHEMA, MERGE_KEY, RAW_ORDER, WIDE_SCHEMA
from jobtide.sources.versions import VersionedTable, key_hashes

log = logging.getLogger(__name__)


def master_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, MERGE_KEY)


def absent(rows: DataFrame, table: VersionedTable) -> DataFrame:
    """The rows whose key the table doesn't hold, by its index."""
    hashed = rows.withColumns({c: h for c, h in zip(("key_a", "key_b"), key_hashes(MERGE_KEY), strict=True)})
    # The index is long and new rows are few: it is first cut to the hashes that they share with it.
    known = table.index().join(hashed.select("key_a", "key_b"), ["key_a", "key_b"], "left_semi")
    return hashed.join(known, ["key_a", "key_b"], "left_anti").select(rows.columns)


def merge_files(table: VersionedTable, new: DataFrame, file_col: str = "run_at", within_order: tuple[str, ...] = ("seq",),
                remove_duplicates: bool = True, hidden: tuple[str, ...] = ()) -> list:
    """Insert the postings that the master lacks, as its next version; returns rows, offered and inserted per file.

    The master beats new files and earlier files beat later ones. Only the
    inserted rows and their index are written. Columns in ``hidden`` are no part of the master. Without ``remove_duplicates`` every row is inserted.
    """
    base = table.version()
    if not remove_duplicates:
        added = new
    elif adaptive_key(new.columns) == MERGE_KEY:
        order = (file_col, *within_order)
        keys = new.select(*dict.fromkeys([*order, *MERGE_KEY]))
        added = pick_rows(new, absent(keep_first(merge.offered_rows(keys, file_col, within_order), MERGE_KEY, order), table))
    else:
        added = merge.inserted_rows(table.read(base), new, file_col, within_order)
    parts = table.write_parts(added, hidden=hidden, dealt=True)
    table.commit(parts, base=base)
    n = F.count(F.lit(1))
    rows = new.groupBy(file_col).agg(n.alias("rows"))
    offered = merge.offered_counts(new, file_col) if remove_duplicates else rows.select(file_col, F.col("rows").alias("offered"))
    inserted = (table.spark.read.schema(new.select(file_col).schema).parquet(*[p["rows"] for p in parts])
                .groupBy(file_col).agg(n.alias("inserted")))
    audit = (rows.join(offered, file_col, "left").join(inserted, file_col, "left")
             .select(file_col, "rows", F.coalesce("offered", F.lit(0)).alias("offered"), F.coalesce("inserted", F.lit(0)).alias("inserted"))
             .orderBy(file_col).collect())
    log.info("master: %d files, %d rows offered, %d inserted", len(audit), sum(r.offered for r in audit), sum(r.inserted for r in audit))
    return audit


def append_files(table: VersionedTable, files=(), folder: str | None = None, remove_duplicates: bool = True) -> list:
    """Merge collected CSV files into the master; returns rows, offered and inserted per file in input order.

    Files take precedence in input order, rows in file order. The master gains
    the columns that only the files have.
    """
    schema = table.manifest()["schema"]
    known = {f.name: f for f in [*(T.StructType.fromJson(schema).fields if schema else MASTER_SCHEMA.fields), *WIDE_SCHEMA.fields]}
    new = read_collection_files(table.spark, files, folder, T.StructType(list(known.values())))
    return merge_files(table, new, "file_rank", ("row_in_file",), remove_duplicates, hidden=("file_rank", "row_in_file"))


@dataclass
class Correction:
    """Rows removed and restored, and the part that holds the restored ones."""

    removed: int = 0
    restored: int = 0
    parts: list[dict] = field(default_factory=list)


def take_out_runs(table: VersionedTable, runs: Collection, source: DataFrame) -> Correction:
    """Make the version that the same merges give without some collection runs.

    ``source`` holds the postings of all merged runs. Where a faulty row had kept
    a later one out, that one comes in. Only the parts that hold faulty rows are
    written anew. Runs that the master holds no rows of change nothing.
    """
    base, faulty = table.manifest(), F.col("run_at").isin(list(runs))
    rows = table.read()
    if not runs or "run_at" not in rows.columns:
        return Correction()
    held = rows.where(faulty).groupBy(F.col("_metadata.file_path").alias("file")).count().collect()
    if not held:
        return Correction()
    files = [unquote(urlsplit(r.file).path) + "/" for r in held]
    touched = [p for p in base["parts"] if any(f.startswith(urlsplit(p["rows"]).path + "/") for f in files)]
    old = table.read(parts=touched)
    sound = source.where(~faulty)
    keys = sound.select(*dict.fromkeys([*RAW_ORDER, *MERGE_KEY]))
    hashed = keys.withColumns({c: h for c, h in zip(("key_a", "key_b"), key_hashes(MERGE_KEY), strict=True)})
    later = hashed.join(old.where(faulty).select(*key_hashes(MERGE_KEY)), ["key_a", "key_b"], "left_semi").select(keys.columns)
    restored = table.write_parts(pick_rows(sound, keep_first(later, MERGE_KEY, RAW_ORDER)), dealt=True)
    table.commit(table.write_parts(old.where(~faulty | F.col("run_at").isNull()), dealt=True) + restored, touched, base["version"])
    done = Correction(sum(r["count"] for r in held), table.read(parts=restored).count(), restored)
    log.info("master: %d runs taken out, %d rows removed, %d restored", len(runs), done.removed, done.restored)
    return done
