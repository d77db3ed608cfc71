"""Nested JSON files as tables: search results, answers of the tag service, province boundaries.

All are read with a declared schema, so that no file is read twice to infer one.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide.schemas import POSTINGS_RAW_SCHEMA

log = logging.getLogger(__name__)

#: What the search itself says about its postings, and not each posting.
SEARCH_COLUMNS = ("run_at", "search_query", "search_location")
SEARCH_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("location", T.StringType()),
    T.StructField("remote_search", T.BooleanType()), T.StructField("error", T.StringType()),
    T.StructField("postings", T.ArrayType(T.StructType([f for f in POSTINGS_RAW_SCHEMA.fields if f.name not in SEARCH_COLUMNS]))),
    T.StructField("broken", T.StringType())])
RUN_TIME, RUN_FORMAT = r"(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})", "yyyy-MM-dd_HH-mm-ss"

TAG_ANSWER = "items array<struct<name:string,count:bigint,has_synonyms:boolean>>, has_more boolean, error_message string"
BOUNDARIES = ("features array<struct<id:int,properties:struct<name:string,cod_prov:string,cartodb_id:int>,"
              "geometry:struct<type:string>>>")


def search_results(spark: SparkSession, folder: str) -> DataFrame:
    """``file, run_at, term, location, remote_search, error, postings, broken``: one row per search.

    Files hold one search a line. The start of their run stands in their path, as
    ``2026-03-02_05-01-00``. A line that is no complete JSON object is kept in
    ``broken``, whatever could be read of it.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").text(folder).where(F.col("value").rlike(r"\S"))
             .select("value", F.col("_metadata.file_path").alias("file")))
    search = F.from_json("value", SEARCH_SCHEMA, {"columnNameOfCorruptRecord": "broken"})
    run_at = F.to_timestamp_ntz(F.regexp_extract("file", RUN_TIME, 1), F.lit(RUN_FORMAT))
    return lines.select("file", run_at.alias("run_at"), search.alias("search")).select("file", "run_at", "search.*")


def tag_answers(spark: SparkSession, folder: str) -> DataFrame:
    """``page, items, has_more, error_message`` from one JSON file per page, whose path holds ``page=3`` or ``page-3``.

    Failed pages are reported with the service's message.
    """
    page = F.regexp_extract("_metadata.file_path", r"page[=_-]?(\d+)", 1).cast("int").alias("page")
    pages = (spark.read.schema(TAG_ANSWER).option("multiLine", "true").option("recursiveFileLookup", "true").json(folder)
             .select(page, "items", "has_more", "error_message"))
    for r in pages.where("items IS NULL").orderBy("page").limit(20).collect():
        log.warning("tag page %s failed: %s", r.page, r.error_message)
    return pages


def boundary_features(spark: SparkSession, path: str) -> DataFrame:
    """``feature_id, properties, geometry_type``: one row per shape of a GeoJSON file. Coordinates are not read."""
    shapes = spark.read.schema(BOUNDARIES).option("multiLine", "true").json(path).select(F.explode("features").alias("f"))
    return shapes.select(F.col("f.id").alias("feature_id"), "f.properties", F.col("f.geometry.type").alias("geometry_type"))


def write_map_layer(shapes: DataFrame, path: str) -> None:
    """Write ``feature_id, name, cod_prov, geometry_type, offers`` as one GeoJSON file (a country's provinces)."""
    feature = F.struct(F.lit("Feature").alias("type"), F.col("feature_id").alias("id"), F.struct("name", "cod_prov", "offers").alias("properties"),
                       F.struct(F.col("geometry_type").alias("type"), F.array().cast("array<double>").alias("coordinates")).alias("geometry"))
    layer = shapes.agg(F.struct(F.lit("FeatureCollection").alias("type"), F.sort_array(F.collect_list(F.struct("feature_id", feature.alias("f"))))
                                .getField("f").alias("features")).alias("layer"))
    layer.select(F.to_json("layer")).write.text(path)
