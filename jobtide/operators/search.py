"""Board searches over collected postings: which postings a search of the grid returns.

A search is (term, city) or (term, remote) on one board. A posting matches when
it is on that board, its title contains the term ignoring case, it is remote (for
a remote search) or its location contains the city ignoring case (for a city
search), and it was posted in the 24 hours before the search time. The newest
matches come first, then collection order; at most ``per_search`` are returned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.functions.cleaning import parse_posting_date
from jobtide.operators.dedup import keep_first

# The collection grid: boards, search terms and cities, in search order.
SITES = ("linkedin", "indeed", "glassdoor")
TERMS = ("Data Engineer", "Data Analyst", "Python Developer", "Backend Engineer", "Software Developer",
         "IA Engineer")
CITIES = ("Málaga", "Granada", "Sevilla", "Madrid", "Barcelona")
REMOTE_LOCATION = "Spain"


def search_grid(spark: SparkSession, cities=CITIES, terms=TERMS, sites=SITES) -> DataFrame:
    """``search_no, term, location, is_remote, site``: every city for every term, then remote searches.

    Numbered from 1 in search order; each search runs on every board.
    """
    searches = [(c, t, False) for c in cities for t in terms] + [(REMOTE_LOCATION, t, True) for t in terms]
    rows = [(i + 1, t, c, r, s) for i, (c, t, r) in enumerate(searches) for s in sites]
    return spark.createDataFrame(rows, "search_no int, term string, location string, is_remote boolean, "
                                       "site string")


def search_postings(raw: DataFrame, at: dt.datetime, per_search: int = 40, hours: int = 24,
                    grid: DataFrame | None = None) -> DataFrame:
    """``search_no, site, rank, job_url`` for every search of the grid at time ``at``."""
    spark = raw.sparkSession
    grid = grid if grid is not None else search_grid(spark)
    t = F.lit(at).cast("timestamp_ntz")
    board = keep_first(raw.where((F.col("run_at") <= t) & F.col("job_url").isNotNull()), ("job_url",))
    posted = parse_posting_date(F.col("date_posted"))
    fresh = board.select("site", "title", "location", "is_remote", "job_url", "run_at", "seq",
                         posted.alias("posted")).where(
        (F.col("posted") >= t - F.expr(f"INTERVAL {hours} HOURS")) & (F.col("posted") <= t))
    g = grid.select(F.col("search_no"), F.col("site").alias("g_site"),
                                F.lower("term").alias("g_term"), F.lower("location").alias("g_loc"),
                                F.col("is_remote").alias("g_remote"))
    cond = ((fresh.site == g.g_site) & F.lower(fresh.title).contains(g.g_term) &
            F.when(g.g_remote, F.coalesce(fresh.is_remote, F.lit(False)))
            .otherwise(F.coalesce(F.lower(fresh.location).contains(g.g_loc), F.lit(False))))
    hits = fresh.join(g, cond, "inner")
    w = Window.partitionBy("search_no", "site").orderBy(F.desc("posted"), "run_at", "seq")
    ranked = hits.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= per_search)
    return ranked.select("search_no", "site", "rank", "job_url")


REMOTE_SEARCH_LOCATION = "Remote (Spain)"


def searches(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """One row per search of the grid, with the boards it runs on and the distinct postings it has collected."""
    label = F.when(F.col("is_remote"), REMOTE_SEARCH_LOCATION).otherwise(F.col("location"))
    grid = (search_grid(spark).groupBy("search_no", F.col("term").alias("search_query"), "location", "is_remote")
            .agg(F.lit(list(SITES)).alias("sites")).withColumn("search_location", label))
    counts = raw.groupBy("search_query", "search_location").agg(F.count_distinct("seq").alias("collected"))
    return grid.join(counts, ["search_query", "search_location"], "left").select(
        "search_no", "search_query", "location", "is_remote", "search_location", "sites",
        F.coalesce("collected", F.lit(0)).cast("bigint").alias("collected"))


def postings_from_searches(results: DataFrame, term_col: str = "term", location_col: str = "search_city",
                           remote_col: str = "search_remote", error_col: str = "error") -> DataFrame:
    """One postings table from per-search result batches.

    Each result row carries its search's term, location and remote flag; rows
    of failed searches (non-null ``error_col``) add nothing, and an empty search
    has no rows to add. Rows are stamped with ``search_query`` and
    ``search_location`` ('Remote (Spain)' for remote searches); the search
    columns themselves are dropped.
    """
    ok = results.where(F.col(error_col).isNull()) if error_col in results.columns else results
    stamped = ok.withColumns({
        "search_query": F.col(term_col),
        "search_location": F.when(F.col(remote_col), F.lit(REMOTE_SEARCH_LOCATION)).otherwise(F.col(location_col))})
    return stamped.drop(term_col, location_col, remote_col, *([error_col] if error_col in results.columns else []))
