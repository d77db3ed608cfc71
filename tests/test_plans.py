"""Physical plans: no Python evaluation, partial top-1 before shuffles, pruned scans."""

import datetime as dt

import pytest

from jobtide.operators import dedup
from jobtide.plans import jobs, queries
from jobtide.sources.tables import postings_raw

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
BATCH_QUERIES = ["dedup_cascade", "dedup_daily_then_monthly", "extract_technologies", "tech_counts",
                 "top_technologies_by_level", "geo_enrich", "company_tier", "site_codes", "search_postings",
                 "reposted_postings", "tech_cooccurrence", "monthly_tech_trend", "province_to_region",
                 "master_append_audit", "column_fill_profile"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_evaluation(spark, data_dir, name):
    plan = _plan(getattr(queries, name)(spark, f"{data_dir}/sf0.001"))
    assert not any(n in plan for n in PYTHON_NODES), plan


def test_dedup_limits_before_the_shuffle(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(dedup.dedup_cascade(postings_raw(spark, f"{data_dir}/sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("WindowGroupLimit") >= 4 and "Partial" in plan


def test_month_read_prunes_partitions(spark, data_dir, tmp_dir):
    from pyspark.sql import functions as F
    jobs.run_daily_ingest(postings_raw(spark, f"{data_dir}/sf0.001"), f"{tmp_dir}/daily")
    month = jobs.read_daily(spark, f"{tmp_dir}/daily").where(
        (F.col("scrape_date") >= F.lit(dt.date(2026, 3, 1))) & (F.col("scrape_date") < F.lit(dt.date(2026, 4, 1))))
    plan = _plan(month)
    assert "PartitionFilters: [isnotnull(scrape_date" in plan and "2026-03-01" in plan


def test_tagging_reads_only_needed_columns(spark, data_dir):
    plan = _plan(queries.tech_counts(spark, f"{data_dir}/sf0.001"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "master_postings" in line][0]
    assert "description" in scan and "company_url" not in scan and "title" not in scan


def test_merge_reads_only_master_keys_for_the_collision_check(spark, data_dir):
    from jobtide.operators import merge
    from jobtide.sources.tables import master_postings
    base = f"{data_dir}/sf0.001"
    plan = _plan(merge.inserted_rows(master_postings(spark, base), postings_raw(spark, base)))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "master_postings" in line]
    assert scans and all("ReadSchema: struct<id:string,job_url:string>" in s for s in scans)
    assert "LeftSemi" in plan and "LeftAnti" in plan
