"""Nested JSON files, broken ones included, read as tables."""

import json
import os

from jobtide.plans import jobs
from jobtide.sources import json_files
from tests.helpers import RUN1, RUN2


def write(path, *lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines))


def test_search_results_become_runs_of_the_daily_table(spark, tmp_dir):
    def search(*postings, **more):  # made-up answers of a board search
        return json.dumps({"term": "Data Analyst", "location": "Spain", "remote_search": True, "postings": list(postings), **more})

    def posting(seq, url, day):
        return {"seq": seq, "id": f"p{seq}", "job_url": url, "title": f"línea\n{seq}", "scrape_date": day, "min_amount": 1.5}

    whole = search(posting(1, "a", "2026-01-01"), posting(2, "a", "2026-01-01"), posting(3, "b", "2026-01-01"))
    write(f"{tmp_dir}/in/2026-01-01_05-01-00.json", whole, "", search(), search(posting(9, "z", "2026-01-01"), error="timed out"))
    write(f"{tmp_dir}/in/2026-01-02_05-01-00.json", search(posting(4, "a", "2026-01-02"), remote_search=False, location="Madrid"), whole[:len(whole) // 2])
    audit = jobs.run_search_results_ingest(spark, f"{tmp_dir}/in", *(f"{tmp_dir}/{n}" for n in ("landing", "aside", "daily")))
    assert [(r.run_at, r.rows, r.after_content) for r in audit] == [(RUN1, 3, 2), (RUN2, 1, 1)]
    daily = {r.seq: r for r in jobs.read_daily(spark, f"{tmp_dir}/daily").collect()}
    assert sorted(daily) == [1, 3, 4] and daily[1].title == "línea\n1" and daily[1].min_amount == 1.5
    assert (daily[1].search_query, daily[1].search_location, daily[4].search_location) == ("Data Analyst", "Remote (Spain)", "Madrid")
    aside = spark.read.parquet(f"{tmp_dir}/aside").collect()
    assert [(r.file.rsplit("/", 1)[-1], r.run_at, r.line) for r in aside] == [("2026-01-02_05-01-00.json", RUN2, whole[:len(whole) // 2])]


def test_tag_answers_and_their_failed_page(spark, tmp_dir):
    write(f"{tmp_dir}/page-1.json", json.dumps({"items": [{"name": "java", "count": 7, "has_synonyms": True}], "has_more": True}, indent=2))
    write(f"{tmp_dir}/page-12.json", json.dumps({"error_message": "throttled"}))
    pages = {r.page: r for r in json_files.tag_answers(spark, tmp_dir).collect()}
    assert sorted(pages) == [1, 12] and pages[12].items is None and pages[12].error_message == "throttled"
    assert [tuple(i) for i in pages[1]["items"]] == [("java", 7, True)] and pages[1].has_more


def test_boundaries_and_map_layer(spark, tmp_dir):
    shapes = [{"type": "Feature", "id": i, "properties": {"name": n, "cod_prov": f"0{i}", "cartodb_id": i},
               "geometry": {"type": "Polygon", "coordinates": [[[0.5, 1]]]}} for i, n in enumerate(["Málaga", None])]
    write(f"{tmp_dir}/in.geojson", json.dumps({"type": "FeatureCollection", "features": shapes}, indent=1))
    found = json_files.boundary_features(spark, f"{tmp_dir}/in.geojson")
    assert [(r.feature_id, r.properties.name, r.geometry_type) for r in found.collect()] == [(0, "Málaga", "Polygon"), (1, None, "Polygon")]
    layer = found.selectExpr("feature_id", "properties.name", "properties.cod_prov", "geometry_type", "5L AS offers")
    json_files.write_map_layer(layer, f"{tmp_dir}/out")
    back = json.loads(spark.read.text(f"{tmp_dir}/out").first()[0])
    assert [(f["id"], f["properties"].get("name"), f["properties"]["offers"]) for f in back["features"]] == [(0, "Málaga", 5), (1, None, 5)]
