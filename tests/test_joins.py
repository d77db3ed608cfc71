"""A dominant key is split over several tasks."""

import pytest
from pyspark.sql import functions as F

from jobtide.operators import encoding
from jobtide.operators.joins import join_per_key

SETTINGS = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
            "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}


@pytest.fixture
def small_partitions(spark):
    before = {k: spark.conf.get(k) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_a_bucket_that_many_rows_share_is_split(spark, tmp_dir, small_partitions):
    rows = spark.range(60_000).selectExpr("id", "sha2(string(id), 256) AS text", "id % 2 AS band", "if(id % 10 < 7, 1, id) AS bucket")
    rows.repartition(12).write.parquet(f"{tmp_dir}/rows")
    rows = spark.read.parquet(f"{tmp_dir}/rows")
    least = rows.groupBy("band", "bucket").agg(F.min("id").alias("least"))
    joined = join_per_key(rows, least, "band", "bucket", how="inner")
    result = joined.collect()
    assert "SortMergeJoin(skew=true)" in joined._jdf.queryExecution().executedPlan().toString()
    assert len(result) == 60_000 and all(r.least == (r.id % 2 if r.bucket == 1 else r.id) for r in result)


def test_company_tiers_split_a_dominant_employer(spark, tmp_dir, small_partitions):
    rows = spark.range(60_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"),
                                      F.when(F.col("id") % 10 < 7, "big").otherwise(F.concat(F.lit("c"), F.col("id") % 500)).alias("company"))
    rows.repartition(12).write.parquet(f"{tmp_dir}/rows")
    tiers = encoding.company_tiers(spark.read.parquet(f"{tmp_dir}/rows"))
    result = tiers.collect()
    plan = tiers._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true)" in plan
    assert len(result) == 60_000 and {r.company_tier for r in result if r.company == "big"} == {2}
