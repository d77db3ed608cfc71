"""Round trips through the CSV exchange files, the JSON cache file and list text."""

import json
import os

import pytest
from pyspark.sql import functions as F

from jobtide.functions.text import list_to_text, text_to_list
from jobtide.plans import jobs
from jobtide.schemas import POSTINGS_RAW_COLUMNS, POSTINGS_RAW_SCHEMA, ddl_schema
from jobtide.sources import csv_files, geo_cache_json
from tests.helpers import RUN2, raw_rows

TRICKY = 'línea 1\nlínea "2" con ""comillas"", \\barra\\ y, comas  \n  🚀 café '


def _tricky_rows(spark):
    return raw_rows(spark, [
        {"seq": 1, "id": "a", "description": TRICKY, "title": "  spaced  ", "min_amount": float("nan"),
         "max_amount": 1.5, "is_remote": True, "job_type": "NA", "company": ""},
        {"seq": 2, "id": "b", "description": None, "title": "x", "run_at": RUN2, "job_type": "None",
         "company": "null"},
        {"seq": 3, "id": "c", "description": "\"starts with a quote", "title": "n/a", "min_amount": 0.0}])


def test_csv_round_trip_keeps_text(spark, tmp_dir):
    df = _tricky_rows(spark)
    path = f"{tmp_dir}/csv"
    csv_files.write_csv_per_key(df, path, F.date_format("run_at", "yyyy-MM-dd_HH-mm"), "run")
    back = {r.seq: r for r in csv_files.read_csv(spark, path, POSTINGS_RAW_SCHEMA).collect()}
    assert back[1].description == TRICKY and back[1].title == "  spaced  "
    assert back[1].min_amount is None and back[1].max_amount == 1.5 and back[1].is_remote is True
    assert back[1].job_type is None and back[1].company is None
    assert back[2].job_type is None and back[2].company is None and back[2].run_at == RUN2
    assert back[3].description == "\"starts with a quote" and back[3].title is None and back[3].min_amount == 0.0
    assert len(os.listdir(path)) >= 2


def test_aligned_union_places_values_by_name(spark, tmp_dir):
    df = _tricky_rows(spark)
    path = f"{tmp_dir}/daily"
    cols = POSTINGS_RAW_COLUMNS
    csv_files.write_csv_per_key(df.where("seq = 1").select(*cols), f"{path}/a", F.lit("x"), "run")
    rev = [c for c in cols if c not in ("emails", "company_logo")][::-1]
    csv_files.write_csv_per_key(df.where("seq > 1").select(*rev), f"{path}/b", F.lit("y"), "run")
    with open(f"{path}/broken.csv", "wb") as f:
        f.write(b"")  # an empty file stands for a file that cannot be read
    back = {r.seq: r for r in csv_files.read_aligned(spark, path, POSTINGS_RAW_SCHEMA).collect()}
    assert sorted(back) == [1, 2, 3]
    assert back[1].description == TRICKY and back[1].id == "a"
    assert back[3].id == "c" and back[3].emails is None and back[3].description == "\"starts with a quote"
    assert back[2].run_at == RUN2


def test_cache_json_round_trip_and_foreign_layouts(spark, tmp_dir):
    cache = spark.createDataFrame([(" Madrid ", "España", "Madrid", "ok"), ("Málaga", "España", "Málaga", "ok"),
                                   ("EMEA", "Error", "Error", "error"), ('Quote "x", y', "A", "B", "ok")],
                                  "location string, country string, city string, status string")
    path = f"{tmp_dir}/cache"
    geo_cache_json.write_cache_json(cache, path)
    back = sorted(tuple(r) for r in geo_cache_json.read_cache_json(spark, path).collect())
    assert back == sorted((r.location, r.country, r.city) for r in cache.collect())
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in os.listdir(path) if f.startswith("part-"))
    assert json.loads(text)[" Madrid "] == ["España", "Madrid"]
    assert geo_cache_json.read_cache_json(spark, f"{tmp_dir}/missing").count() == 0
    os.makedirs(f"{tmp_dir}/indented")
    with open(f"{tmp_dir}/indented/cache.json", "w", encoding="utf-8") as f:
        json.dump({"Madrid": ["España", "Madrid"], "Lisboa": ["Portugal", "Lisboa"]}, f, ensure_ascii=False, indent=4)
    assert geo_cache_json.read_cache_json(spark, f"{tmp_dir}/indented").count() == 2
    os.makedirs(f"{tmp_dir}/compact")
    with open(f"{tmp_dir}/compact/cache.json", "w", encoding="utf-8") as f:
        json.dump({"Madrid": ["España", "Madrid"]}, f, ensure_ascii=False)
    assert geo_cache_json.read_cache_json(spark, f"{tmp_dir}/compact").count() == 1
    os.makedirs(f"{tmp_dir}/corrupt")
    with open(f"{tmp_dir}/corrupt/cache.json", "w", encoding="utf-8") as f:
        f.write('{\n"Madrid": ["España", "Madrid"],\n"Lisb')  # deliberately truncated for the test
    assert geo_cache_json.read_cache_json(spark, f"{tmp_dir}/corrupt").count() == 0


def test_list_text_round_trip(spark):
    df = spark.createDataFrame([(["aws", "python"],), (None,), (["c++", ".net"],)], "t array<string>")
    out = df.select("t", list_to_text(F.col("t")).alias("s")).select("t", "s", text_to_list(F.col("s")).alias("b"))
    rows = out.collect()
    assert rows[0].s == "['aws', 'python']"
    assert all(r.b == r.t for r in rows)
    junk = spark.createDataFrame([("not a list",), ("['a', ",), ('["x", "y"]',)], "s string")
    assert [r.b for r in junk.select(text_to_list(F.col("s")).alias("b")).collect()] == [None, None, ["x", "y"]]


def test_list_text_keeps_apostrophes_and_rejects_other_text(spark):
    lists = [["L'Hospitalet", "a\\b", 'say "x"', "'", ""], [], ["x, y", "[z]"]]
    df = spark.createDataFrame([(x,) for x in lists], "t array<string>").select(list_to_text(F.col("t")).alias("s"))
    assert [r.b for r in df.select(text_to_list(F.col("s")).alias("b")).collect()] == lists
    junk = spark.createDataFrame([(x,) for x in ("['a'] x", "[1, 2]", "['a' 'b']", "['a'", "[,]", "")], "s string")
    assert {r.b for r in junk.select(text_to_list(F.col("s")).alias("b")).collect()} == {None}


def test_a_snapshot_counts_once_it_is_complete(spark, tmp_dir):
    root = f"{tmp_dir}/file"
    schema = ddl_schema("k bigint, absent string")
    assert csv_files.read_csv_snapshot(spark, root, schema).count() == 0
    csv_files.write_csv_snapshot(spark.range(3).withColumnRenamed("id", "k"), root)
    broken = spark.range(9).select(F.expr("if(id = 8, raise_error('broken off'), id)").alias("k"))
    with pytest.raises(Exception, match="broken off"):
        csv_files.write_csv_snapshot(broken, root)
    assert sorted(map(tuple, csv_files.read_csv_snapshot(spark, root, schema).collect())) == [(0, None), (1, None), (2, None)]
    newer = csv_files.write_csv_snapshot(spark.range(1).select("id", F.lit("x").alias("absent"), F.col("id").alias("k")), root)
    assert newer.endswith("/0000000002")
    assert [tuple(r) for r in csv_files.read_csv_snapshot(spark, root, schema).collect()] == [(0, "x")]


def test_training_file_keeps_places_and_technologies(spark, tmp_dir):
    rows = [(1, 0, "España", "L'Hospitalet, \"L'H\" \\ x", ["c++", "node.js"], 2), (2, 1, "España", " A Coruña ", None, 0), (3, 1, None, None, [], 1)]
    table = spark.createDataFrame(rows, "master_seq bigint, site_code int, country string, city string, technologies array<string>, company_tier int")
    jobs.write_training_file(table, f"{tmp_dir}/file")
    back = jobs.read_training_file(spark, f"{tmp_dir}/file").orderBy("master_seq")
    renamed = back.select("master_seq", F.col("site").alias("site_code"), "country", "city", "technologies", F.col("companySegunVacantes").alias("company_tier"))
    assert [tuple(r) for r in renamed.collect()] == rows
    assert [r.location for r in back.collect()][1:] == ["['España', ' A Coruña ']", None]
    jobs.write_training_file(table.drop("country", "city", "technologies"), f"{tmp_dir}/file")
    assert {(r.location, r.city, r.technologies) for r in jobs.read_training_file(spark, f"{tmp_dir}/file").collect()} == {(None, None, None)}


def test_snapshot_sink_and_quoted_items(spark, tmp_dir):
    from jobtide.functions.text import location_part, quoted_items
    from jobtide.sources.tables import read_or_empty
    df = spark.createDataFrame([(1, ["aws", "python"], ("España", "Madrid")), (2, None, None)],
                               "k int, technologies array<string>, location struct<country:string,city:string>")
    folder = csv_files.write_csv_snapshot(df, f"{tmp_dir}/snap")
    back = spark.read.options(**csv_files.READ_OPTIONS).schema("k int, technologies string, location string").csv(
        folder).orderBy("k").collect()
    assert back[0].technologies == "['aws', 'python']" and back[0].location == "['España', 'Madrid']"
    assert back[1].technologies is None
    parsed = spark.createDataFrame([(r.location,) for r in back], "l string").select(
        quoted_items(F.col("l")).alias("q")).select(location_part(F.col("q"), 1).alias("city")).collect()
    assert parsed[0].city == "Madrid" and parsed[1].city is None
    empty = read_or_empty(spark, f"{tmp_dir}/no_master", POSTINGS_RAW_SCHEMA)
    assert empty.count() == 0 and empty.columns == POSTINGS_RAW_COLUMNS
    assert csv_files.collection_files(spark, [f"{tmp_dir}/nope.csv"]) == []
