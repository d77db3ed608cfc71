"""Folder and file keys of collection periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_key(ts: Column) -> Column:
    return F.date_format(ts, "dd-MM-yyyy")


def time_key(ts: Column) -> Column:
    return F.date_format(ts, "HH-mm")


def month_key(ts: Column) -> Column:
    """Month a provisional monthly run on that day processes: its own month."""
    return F.date_format(ts, "MM-yyyy")


def final_month_key(ts: Column) -> Column:
    """Month a final monthly run on that day processes: the previous calendar month."""
    return F.date_format(F.add_months(F.trunc(F.to_date(ts), "month"), -1), "MM-yyyy")

