"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

TABLES = ("postings_raw", "master_postings", "gazetteer", "geo_cache", "tag_pages", "stop_words",
          "boundary_features", "place_regions", "postings_wide")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v * (1 + 1e-13):.8g}")  # so that a last digit of five rounds the same way in both
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duckdb_rows(base_dir: str, sql: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(spark_df, base_dir: str, sql: str, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    cols, drows = duckdb_rows(base_dir, sql)
    if list(cols) != list(spark_df.columns):
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    s = Counter(tuple(_norm(x) for x in r) for r in spark_df.collect())
    d = Counter(tuple(_norm(x) for x in r) for r in drows)
    if s == d:
        return None
    only_s = list((s - d).elements())[:limit]
    only_d = list((d - s).elements())[:limit]
    return (f"rows differ: spark {sum(s.values())} vs sql {sum(d.values())}\n"
            f"  only in spark: {only_s}\n  only in sql: {only_d}")
