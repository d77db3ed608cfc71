"""Parquet tables of a data folder, one file or folder per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtide.schemas import MASTER_SCHEMA, POSTINGS_RAW_SCHEMA


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def postings_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw postings read with their declared schema (no inference)."""
    return spark.read.schema(POSTINGS_RAW_SCHEMA).parquet(table_path(base_dir, "postings_raw"))


def master_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(MASTER_SCHEMA).parquet(table_path(base_dir, "master_postings"))


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A missing table reads as an empty one with the given schema."""
    from jobtide.session import path_exists
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
