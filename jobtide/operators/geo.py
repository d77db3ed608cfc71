"""Location cache: find misses, resolve them against geocoder answers, upsert, enrich postings.

The cache maps a raw location text (compared byte for byte) to a country and
city plus a status: ``ok``, ``unknown`` (nothing found: 'Desconocido' twice) or
``error`` (the lookup failed: 'Error' twice). Cached unknown and error entries
are kept as they are; failed lookups are tried again only on request.

Cache, gazetteer and postings all grow with the data, so none is broadcast by
hand: the joins are equi-joins on the location text and adaptive execution
switches to a broadcast only when a side is measured small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.geo import city_of, country_of

UNKNOWN_LABEL = "Desconocido"
ERROR_LABEL = "Error"
CACHE_COLUMNS = ("location", "country", "city", "status")


def cache_misses(postings: DataFrame, cache: DataFrame, location_col: str = "location") -> DataFrame:
    """Distinct non-null location texts of the postings that the cache does not hold."""
    locs = (postings.select(F.col(location_col).alias("location"))
            .where(F.col("location").isNotNull()).distinct())
    # Only cache entries for these locations matter; the semi join lets the
    # (small) distinct locations be broadcast against the growing cache.
    known = cache.select("location").join(locs, "location", "left_semi")
    return locs.join(known, "location", "left_anti")


def answers_country_city(gazetteer: DataFrame) -> DataFrame:
    """``location, country, city`` for every successful geocoder answer with an address."""
    ok = gazetteer.where(~F.col("failed") & F.col("address").isNotNull())
    return ok.select("location", country_of(F.col("address"), F.col("attributes")).alias("country"),
                     city_of(F.col("address"), F.col("attributes")).alias("city"))


def resolve(misses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Resolve each miss: an answer gives ok, a failed lookup error, no usable answer unknown."""
    g = gazetteer.select("location", "address", "attributes", "failed")
    j = misses.select("location").join(g, "location", "left")
    failed = F.coalesce(F.col("failed"), F.lit(False))
    found = ~failed & F.col("address").isNotNull()
    country = country_of(F.col("address"), F.col("attributes"))
    city = city_of(F.col("address"), F.col("attributes"))
    return j.select(
        "location",
        F.when(failed, ERROR_LABEL).when(found, country).otherwise(UNKNOWN_LABEL).alias("country"),
        F.when(failed, ERROR_LABEL).when(found, city).otherwise(UNKNOWN_LABEL).alias("city"),
        F.when(failed, "error").when(found, "ok").otherwise("unknown").alias("status"))


def upsert(cache: DataFrame, entries: DataFrame) -> DataFrame:
    """Entries written over the cache: a location in both takes the entry's values."""
    keep = cache.join(entries.select("location"), "location", "left_anti")
    return keep.select(*CACHE_COLUMNS).unionByName(entries.select(*CACHE_COLUMNS))


def refresh(postings: DataFrame, cache: DataFrame, gazetteer: DataFrame, location_col: str = "location",
            retry_errors: bool = False) -> DataFrame:
    """The grown cache: every cached row plus one resolved row per miss.

    With ``retry_errors`` the entries of failed lookups are resolved anew too.
    """
    wanted, kept = cache_misses(postings, cache, location_col), cache.select(*CACHE_COLUMNS)
    if retry_errors:
        failed = F.coalesce(F.col("status") == "error", F.lit(False))
        wanted, kept = wanted.unionByName(kept.where(failed).select("location")), kept.where(~failed)
    return kept.unionByName(resolve(wanted, gazetteer).select(*CACHE_COLUMNS))


def enrich(postings: DataFrame, cache: DataFrame, location_col: str = "location",
           precision: bool = True, drop_location: bool = True) -> DataFrame:
    """Add ``country`` and ``city`` from the cache (a null or unmatched location gives nulls).

    With ``precision`` false only the country is resolved and city is null.
    """
    lookup = cache.select(F.col("location").alias("__loc"), F.col("country"),
                          (F.col("city") if precision else F.lit(None).cast("string")).alias("city"))
    out = postings.join(lookup, postings[location_col] == lookup["__loc"], "left").drop("__loc")
    return out.drop(location_col) if drop_location else out
