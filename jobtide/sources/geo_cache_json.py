"""The location cache's JSON exchange form: one object mapping a location to ``[country, city]``.

The status column is not part of this form. The writer puts one entry per line
between the braces, so the file stays valid JSON while entries can be read line
by line in parallel; the reader also accepts the whole object on one line. A
missing file, or text that is not such an object, reads as an empty cache.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.session import path_exists

log = logging.getLogger(__name__)

CACHE_MAP = "map<string,array<string>>"
EMPTY_SCHEMA = "location string, country string, city string"


def write_cache_json(cache: DataFrame, path: str) -> None:
    """Write ``{ "loc": ["country", "city"], ... }`` as a single text file, one entry per line.

    Entries are serialised in parallel; only the final ordered concatenation runs
    through the single writer task, streaming line by line.
    """
    entry = F.to_json(F.create_map(F.col("location"), F.array("country", "city")))
    body = F.expr("substring(e, 2, length(e) - 2)")
    lines = cache.select(entry.alias("e")).select(body.alias("line"))
    # Entries are unique, so the greatest line is the last one after sorting: it takes no comma.
    last = lines.agg(F.max("line")).scalar()
    numbered = lines.withColumn("line", F.when(F.col("line") == last, F.col("line"))
                                .otherwise(F.concat("line", F.lit(","))))
    spark = cache.sparkSession
    framed = (spark.createDataFrame([(0, "{")], "k int, line string")
              .unionByName(numbered.select(F.lit(1).alias("k"), "line"))
              .unionByName(spark.createDataFrame([(2, "}")], "k int, line string")))
    framed.orderBy("k", "line").coalesce(1).select("line").write.mode("errorifexists").text(path)


def read_cache_json(spark: SparkSession, path: str) -> DataFrame:
    """``location, country, city`` from the JSON form; missing or invalid input gives no rows."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], EMPTY_SCHEMA)
    lines = (spark.read.text(path).select(F.trim(F.col("value")).alias("t"),
                                          F.col("_metadata.file_path").alias("file"))
             .where(F.col("t") != ""))
    t = F.regexp_replace("t", ",$", "")
    whole = F.col("t").startswith("{") & F.col("t").endswith("}")
    brace = F.col("t").isin("{", "}")
    text = F.when(whole, t).when(~brace, F.concat(F.lit("{"), t, F.lit("}")))
    parsed = lines.select("file", brace.alias("brace"), F.col("t"),
                          F.from_json(text, CACHE_MAP).alias("m"), text.alias("src"))
    # A file is valid when every non-brace line parses and its braces balance.
    checks = parsed.groupBy("file").agg(
        F.sum(F.when(~F.col("brace") & F.col("m").isNull(), 1).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("t") == "{", 1).otherwise(0)).alias("open"),
        F.sum(F.when(F.col("t") == "}", 1).otherwise(0)).alias("close"),
        F.sum(F.when(~F.col("brace"), 1).otherwise(0)).alias("entries"))
    good = checks.where((F.col("bad") == 0) & (F.col("open") == F.col("close")) &
                        (F.col("open") <= 1) & ((F.col("open") == 1) | (F.col("entries") == 1)))
    entries = parsed.where(~F.col("brace")).join(good.select("file"), "file", "left_semi")
    kv = entries.select(F.explode("m").alias("location", "v"))
    # Files laid out otherwise (e.g. indented arrays) are parsed whole; their number is small.
    others = [r.file for r in checks.join(good.select("file"), "file", "left_anti").select("file").collect()]
    if others:
        log.info("parsing %d cache file(s) as whole documents", len(others))
        whole_doc = spark.read.text(others, wholetext=True).select(
            F.from_json("value", CACHE_MAP).alias("m"))
        kv = kv.unionByName(whole_doc.select(F.explode("m").alias("location", "v")))
    return kv.where(F.size("v") == 2).select("location", F.col("v")[0].alias("country"),
                                            F.col("v")[1].alias("city"))
