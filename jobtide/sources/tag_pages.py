"""Popular-tag pages, most popular first, as read from the tag list service's saved answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tag_dictionary_pages(pages: DataFrame, limit: int = 200, page_size: int = 100) -> DataFrame:
    """Items of pages 1 .. limit // page_size in page order, stopping at the first failed page.

    A failed page (null ``items``) and every later page contribute nothing. Output:
    ``page, position, name, count`` with a 1-based position inside the page.
    """
    last = limit // page_size
    wanted = pages.where(F.col("page").between(1, last))
    # First failed page, computed as a scalar subquery (the page table is a handful of rows).
    first_failed = wanted.where(F.col("items").isNull()).agg(F.min("page").alias("p"))
    stop = F.coalesce(first_failed.scalar(), F.lit(last + 1))
    ok = wanted.where(F.col("page") < stop)
    return (ok.select("page", F.posexplode("items").alias("pos", "item"))
            .select("page", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("item.name").alias("name"), F.col("item.count").alias("count")))
