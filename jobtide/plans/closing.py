"""Closing collection months: final monthly tables, then retiring the daily data they were made from.

Daily and monthly tables are versioned tables. Daily parts are named by their run,
monthly ones by their month. A closing remembers the parts it read and retires
those alone, so a run that arrives meanwhile stays for the next closing.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import functions as F

from jobtide.operators.dedup import dedup_cascade
from jobtide.schemas import CONTENT_KEY, RAW_ORDER, URL_KEY
from jobtide.sources.versions import VersionedTable

log = logging.getLogger(__name__)


@dataclass
class Closing:
    """Daily parts that were read and monthly parts that were written."""

    read: list[dict]
    written: list[dict]


def write_final_months(daily: VersionedTable, monthly: VersionedTable, before: dt.date) -> Closing:
    """Bring the daily rows of all months before the month of ``before`` into their final tables.

    The first row per URL stays, then the first per content key, with the rows
    that a final table has already going first. Those never leave it: only what
    comes in is written.
    """
    parts = [p for p in daily.manifest()["parts"] if p["group"][:7] < before.strftime("%Y-%m")]
    if not parts:
        return Closing([], [])
    rows, month = daily.read(parts=parts), F.date_format("scrape_date", "yyyy-MM")
    keys = ["seq", "run_at", *URL_KEY, *CONTENT_KEY]
    offered = rows.select(*keys, month.alias("month"), F.lit(1).alias("closing"))
    touched = {p["group"][:7] for p in parts}
    final = [p for p in monthly.manifest()["parts"] if p["group"] in touched]
    if final:
        offered = monthly.read(parts=final).select(*keys, month.alias("month"), F.lit(0).alias("closing")).unionByName(offered)
    new = dedup_cascade(offered, ("closing", *RAW_ORDER), ("month",)).where("closing = 1").select("seq")
    written = monthly.write_parts(rows.join(new, "seq", "left_semi").select(rows.columns), month)
    monthly.commit(written)
    return Closing(parts, written)


def retire(daily: VersionedTable, closing: Closing) -> list[str]:
    """Take the daily parts that a closing has read out of the daily table; returns their runs."""
    runs = sorted(p["group"] for p in closing.read)
    if runs:
        daily.commit(remove=closing.read)
    log.info("%d runs retired: %s", len(runs), ", ".join(runs))
    return runs
