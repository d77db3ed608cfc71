"""Hand-worked cases of the cleaning, dedup, tagging, tier and geography rules."""

import datetime as dt

from pyspark.sql import functions as F

from jobtide.functions.cleaning import null_sentinel_columns, parse_posting_date
from jobtide.functions.periods import final_month_key, month_key
from jobtide.operators import dedup, encoding, geo, merge, profiling, reports, tagging
from jobtide.plans.master import append_files, master_table
from jobtide.plans import jobs
from tests.helpers import RUN1, RUN2, dedup_rows, master_rows, raw_rows


def seqs(df):
    return sorted(r.seq for r in df.select("seq").collect())


def test_cascade_passes_do_not_commute(spark):
    df = dedup_rows(spark, [(1, "u1", "A"), (2, "u2", "A"), (3, "u2", "B"), (4, None, "C"), (5, None, "D"),
                            (6, "u3", None), (7, "u4", None)])
    assert seqs(dedup.dedup_cascade(df)) == [1, 4, 6]
    reversed_passes = dedup.dedup_by_url(dedup.dedup_by_content(df))
    assert 3 in seqs(reversed_passes)


def test_daily_then_monthly_differs_from_one_pass(spark):
    df = dedup_rows(spark, [(1, "u1", "A"), (2, "u2", "A")], RUN1).unionByName(
        dedup_rows(spark, [(3, "u2", "B")], RUN2))
    assert seqs(dedup.dedup_daily_then_monthly(df)) == [1, 3]
    assert seqs(dedup.dedup_cascade(df)) == [1]


def test_exact_copies_count_once(spark):
    df = dedup_rows(spark, [(1, "u1", "A"), (1, "u1", "A"), (2, "u1", "B")])
    assert seqs(dedup.dedup_by_url(df)) == [1]


def test_master_append_insert_if_absent(spark):
    master = master_rows(spark, [{"id": "a", "job_url": "u1", "title": "old", "master_seq": 1}])
    new = raw_rows(spark, [{"id": "a", "job_url": "u1", "title": "new", "seq": 1},
                           {"id": "a", "job_url": "u2", "title": "x", "seq": 2},
                           {"id": "a", "job_url": "u2", "title": "y", "seq": 3}])
    out = merge.merge_into_master(master, new)
    assert sorted(r.title for r in out.collect()) == ["old", "x"]
    audit = merge.merge_audit(master, new).collect()
    assert [(a.rows, a.offered, a.inserted) for a in audit] == [(3, 2, 1)]
    again = merge.merge_into_master(out, new)
    assert again.count() == out.count()


def test_master_append_null_keys_are_equal(spark):
    master = master_rows(spark, [{"id": "a", "job_url": None, "title": "old", "master_seq": 1}])
    new = raw_rows(spark, [{"id": "a", "job_url": None, "title": "new", "seq": 1}])
    assert merge.inserted_rows(master, new).count() == 0


def test_adaptive_key(spark):
    df = raw_rows(spark, [{"id": "a", "job_url": "u1", "seq": 1}, {"id": "a", "job_url": "u2", "seq": 2}])
    assert dedup.adaptive_key(df.columns) == ("id", "job_url")
    no_url = df.drop("job_url")
    assert dedup.adaptive_key(no_url.columns) == ("id",)
    assert seqs(dedup.dedup_adaptive(no_url)) == [1]
    assert dedup.dedup_adaptive(no_url.drop("id")).count() == 2


def test_period_keys(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 5, 1),)], "t timestamp_ntz")
    r = df.select(month_key(F.col("t")).alias("m"), final_month_key(F.col("t")).alias("f")).first()
    assert (r.m, r.f) == ("01-2026", "12-2025")
    assert jobs.month_to_process(dt.date(2026, 1, 1), True) == dt.date(2025, 12, 1)
    assert jobs.month_to_process(dt.date(2026, 1, 1), False) == dt.date(2026, 1, 1)


def test_sentinels_are_whole_cell_and_case_sensitive(spark):
    df = spark.createDataFrame([("Unknown",), ("unknown",), ("[]",), ("N/A",), ("<NA>",), (" None",), ("NaN",)],
                               "v string")
    out = [r.v for r in null_sentinel_columns(df).collect()]
    assert out == [None, "unknown", None, None, None, " None", "NaN"]


def test_posting_dates(spark):
    df = spark.createDataFrame([("2026-01-05",), ("2026-01-05 10:11:12",), ("2026-02-30",), (" 2026-01-05",),
                                ("2026-01-05T10:11:12",), ("hace 3 días",), ("",), (None,), ("2026-01-05 24:00:00",), ("2026-01-05\n",)],
                               "s string")
    out = [r.d for r in df.select(parse_posting_date(F.col("s")).alias("d")).collect()]
    assert out[:2] == [dt.datetime(2026, 1, 5), dt.datetime(2026, 1, 5, 10, 11, 12)]
    assert out[2:] == [None] * 8


def test_fill_rule(spark):
    rows = [(i, "x" if i == 0 else None, "y" if i < 2 else None, None) for i in range(10)]
    df = spark.createDataFrame(rows, "k int, one string, two string, none string")
    prof = {r.column_name: (r.kept, r.reason) for r in profiling.fill_profile(df).collect()}
    assert prof == {"k": (True, None), "one": (False, "sparse"), "two": (True, None), "none": (False, "empty")}
    kept, dropped = profiling.drop_sparse_columns(df, keep=("none",))
    assert kept.columns == ["k", "two", "none"] and dropped == {"empty": [], "sparse": ["one"]}


def test_first_seen_codes(spark):
    df = spark.createDataFrame([(1, "indeed"), (2, "linkedin"), (3, None), (4, "indeed")], "o int, site string")
    out = encoding.first_seen_codes(df, "site", "o", "code").orderBy("o")
    assert [r.code for r in out.collect()] == [0, 1, -1, 0]


def test_quantile_thresholds_and_tiers(spark):
    counts = spark.createDataFrame([(c, n) for c, n in zip("abcde", [1, 2, 3, 4, 10])], "company string, offers long")
    th = encoding.count_thresholds(counts).first()
    assert round(th.lo_quantile, 9) == 1.1 and round(th.hi_quantile, 9) == 9.4 and (th.lo, th.hi) == (1, 9)
    rows = [(c,) for c, n in zip("abcde", [1, 2, 3, 4, 10]) for _ in range(n)] + [(None,)]
    df = spark.createDataFrame(rows, "company string")
    tiers = {(r.company, r.company_tier) for r in encoding.company_tiers(df).collect()}
    assert tiers == {("a", 0), ("b", 1), ("c", 1), ("d", 1), ("e", 2), (None, 1)}
    assert df.count() == encoding.company_tiers(df).count()


def test_all_single_posting_companies_are_top_tier(spark):
    df = spark.createDataFrame([(c,) for c in "abcd"], "company string")
    assert {r.company_tier for r in encoding.company_tiers(df).collect()} == {2}


FIXTURE_DICT = ["python", "sql", "aws", "docker", "c++", "go", "r", "node.js", "javascript", "java", ".net",
                "kubernetes", "spring-boot"]


def _tag(spark, texts):
    d = spark.createDataFrame([(t, len(t) <= 2) for t in FIXTURE_DICT], "term string, case_sensitive boolean")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "k int, description string")
    return [r.technologies for r in tagging.tag_descriptions(df, d).orderBy("k").collect()]


def test_tagging_cases(spark):
    out = _tag(spark, ["Python y PYTHON, Go, AWS/Docker, Node.js.", "go r C++ .NET JavaScript", "nada que ver", None,
                       "Java? no: javascript", "C# y c# y Spring-Boot"])
    assert out == [["aws", "docker", "node.js", "python"], [".net", "c++", "go", "javascript", "r"], None, None,
                   ["java", "javascript"], ["spring-boot"]]


def test_dictionary_build(spark):
    tags = spark.createDataFrame([("python",), ("testing",), ("this",), ("go",), ("c",), ("Qt",), (None,), ("python",)],
                                 "name string")
    stops = spark.createDataFrame([("this", "en"), ("go", "en"), ("qt", "en")], "word string, lang string")
    d = {r.term: r.case_sensitive for r in tagging.build_dictionary(tags, stops).collect()}
    assert d == {"python": False, "go": True, "r": True, "c": True}


def test_country_city_from_answers(spark):
    addr = "Málaga, Andalucía, España"
    g = spark.createDataFrame([
        ("a", addr, None, False), ("b", addr, {"City": "", "Region": "Andalucía"}, False),
        ("c", addr, {"Region": "Andalucía"}, False), ("d", addr, {"Country": "", "CntryName": "Spain"}, False),
        ("e", addr, {"CntryName": "ES"}, False), ("f", None, None, False), ("g", None, None, True)],
        "location string, address string, attributes map<string,string>, failed boolean")
    out = {r.location: (r.country, r.city) for r in geo.answers_country_city(g).collect()}
    assert out == {"a": ("España", "Málaga"), "b": ("España", "Málaga"), "c": ("España", "Andalucía"),
                   "d": ("España", "Málaga"), "e": ("ES", "Málaga")}
    misses = spark.createDataFrame([("a",), ("f",), ("g",), ("zz",)], "location string")
    res = {r.location: (r.country, r.city, r.status) for r in geo.resolve(misses, g).collect()}
    assert res == {"a": ("España", "Málaga", "ok"), "f": ("Desconocido", "Desconocido", "unknown"),
                   "g": ("Error", "Error", "error"), "zz": ("Desconocido", "Desconocido", "unknown")}


def test_geo_refresh_is_idempotent(spark):
    cache = spark.createDataFrame([("Madrid", "España", "Madrid", "ok"), ("EMEA", "Error", "Error", "error")],
                                  "location string, country string, city string, status string")
    g = spark.createDataFrame([("EMEA", "Europa", None, False), ("Sevilla", "Sevilla, Andalucía, España", None, False)],
                              "location string, address string, attributes map<string,string>, failed boolean")
    posts = spark.createDataFrame([("Madrid",), ("EMEA",), ("Sevilla",), (None,), ("Sevilla",)], "location string")
    once = geo.refresh(posts, cache, g)
    assert sorted(tuple(r) for r in once.collect()) == [("EMEA", "Error", "Error", "error"),
                                                        ("Madrid", "España", "Madrid", "ok"),
                                                        ("Sevilla", "España", "Sevilla", "ok")]
    assert geo.cache_misses(posts, once).count() == 0
    enriched = geo.enrich(posts, once)
    assert enriched.count() == posts.count()


def test_spain_city_filter_and_provinces(spark):
    df = spark.createDataFrame([("España", "Madrid"), ("España", "España"), ("Portugal", "Lisboa"), (None, None),
                                ("España", "Madrid, Comunidad de")], "country string, city string")
    assert [r.city for r in reports.spain_city_rows(df).collect()] == ["Madrid", "Madrid, Comunidad de"]
    assert [tuple(r) for r in reports.offers_by_province(df).collect()] == [("Madrid", 2)]


def test_share_filter(spark):
    df = spark.createDataFrame([("a", 991), ("b", 5), ("c", 4)], "province string, offers long")
    assert sorted(r.province for r in reports.share_filter(df, 0.005).collect()) == ["a", "b"]


def test_top_k_ties_break_by_name(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1)], "technology string, offers long")
    assert [(r.rank, r.technology) for r in reports.top_k(df, 3).orderBy("rank").collect()] == [
        (1, "c"), (2, "a"), (3, "b")]


def test_cooccurrence_pairs(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["a", "c"],), (None,), (["b"],)], "technologies array<string>")
    assert sorted(tuple(r) for r in reports.cooccurrence(df).collect()) == [("a", "b", 1), ("a", "c", 2), ("b", "c", 1)]


def test_name_variants_group_case_accents_and_spaces(spark):
    import unicodedata

    def fold(s):
        s = " ".join(s.split())
        return "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c) != "Mn").casefold()

    decomposed = unicodedata.normalize("NFD", "Telefónica")
    # made-up employer names: one spelling twice, a decomposed accent, case and space variants
    names = ["Telefónica", "Telefónica", decomposed, "telefonica", " TELEFÓNICA", "Tele  fónica", "Indra", "Indra",
             None, "Unknown Co", "unknown co"]
    df = spark.createDataFrame([(n,) for n in names], "company string")
    out = profiling.name_variants(df, "company").collect()
    expected = {}
    for n in names:
        if n is not None:
            expected.setdefault(fold(n), {}).setdefault(n, 0)
            expected[fold(n)][n] += 1
    groups = {k: v for k, v in expected.items() if len(v) > 1}
    assert sorted((r.value, r.offers) for r in out) == sorted((n, c) for v in groups.values() for n, c in v.items())
    by_value = {r.value: r for r in out}
    assert by_value["telefonica"].canonical == "Telefónica" and by_value["telefonica"].group_offers == 5
    assert by_value[decomposed].offers == 1 and "Tele  fónica" not in by_value
    assert "Indra" not in by_value


def test_master_append_from_files(spark, tmp_dir):
    from jobtide.sources import csv_files
    master = master_rows(spark, [{"id": "a", "job_url": "u1", "title": "old", "master_seq": 1}])
    master.write.parquet(f"{tmp_dir}/master")
    f1 = raw_rows(spark, [{"id": "a", "job_url": "u1", "title": "new"}, {"id": "a", "job_url": "u2", "title": "x"},
                          {"id": "a", "job_url": "u2", "title": "y"}]).select("title", "job_url", "id")
    f2 = raw_rows(spark, [{"id": "a", "job_url": "u2", "title": "z"}, {"id": "b", "job_url": None, "title": "w"}]
                  ).select("id", "job_url", "title", "description")
    f1.coalesce(1).write.options(**csv_files.WRITE_OPTIONS).csv(f"{tmp_dir}/f1")
    f2.coalesce(1).write.options(**csv_files.WRITE_OPTIONS).csv(f"{tmp_dir}/f2")
    files = [sorted(str(p) for p in __import__("pathlib").Path(f"{tmp_dir}/{d}").glob("part-*.csv"))[0]
             for d in ("f1", "f2")] + [f"{tmp_dir}/missing.csv"]
    table = master_table(spark, f"{tmp_dir}/versions")
    table.commit(table.adopt(f"{tmp_dir}/master"))
    assert [tuple(r) for r in append_files(table, files)] == [(0, 3, 2, 1), (1, 2, 2, 1)]
    assert sorted(r.title for r in table.read().collect()) == ["old", "w", "x"]
    empty = master_table(spark, f"{tmp_dir}/none")
    assert len(append_files(empty, files[:1])) == 1 and empty.read().count() == 2


def test_repeated_file_appends_keep_every_value(spark, tmp_dir):
    import os
    os.makedirs(f"{tmp_dir}/in")
    wide = [f"extra{i}" for i in range(40)]
    with open(f"{tmp_dir}/in/12-2025.csv", "w", encoding="utf-8") as f:  # forty columns before the known ones
        f.write(",".join([*wide, "id", "job_url", "title", "emails"]) + "\n" + ",".join([*map(str, range(40)), "a", "u1", "first", "x@y"]) + "\n")
    with open(f"{tmp_dir}/in/01-2026.csv", "w", encoding="utf-8") as f:
        f.write("id,title,job_url\na,later,u1\nb,new,u2\n")
    table = master_table(spark, f"{tmp_dir}/versions")
    append_files(table, folder=f"{tmp_dir}/in")
    one = {r.id: r for r in table.read().collect()}
    assert (one["a"].title, one["a"].extra39, one["a"].emails, one["b"].title) == ("first", "39", "x@y", "new")
    with open(f"{tmp_dir}/more.csv", "w", encoding="utf-8") as f:
        f.write("id,job_url,title\nc,u3,third\na,u1,again\n")
    append_files(table, [f"{tmp_dir}/more.csv"])
    two = {r.id: r for r in table.read().collect()}
    assert {k: two[k] for k in one} == one and two["c"].title == "third" and "file_rank" not in one["a"]
    append_files(table, [f"{tmp_dir}/more.csv"], remove_duplicates=False)
    assert sorted(r.title for r in table.read().collect()) == ["again", "first", "new", "third", "third"]


def test_approximate_thresholds_of_few_companies(spark):
    counts = spark.createDataFrame([(n,) for n in (1, 2, 3, 4, 10)], "offers long")
    r = encoding.approx_count_thresholds(counts).first()
    assert 1.06 <= r.lo_quantile <= 1.14 and 9.16 <= r.hi_quantile <= 9.64 and (r.lo, r.hi) == (1, 9)


def test_training_table_and_report_of_a_few_postings(spark, tmp_dir):
    from jobtide.schemas import GEO_CACHE_SCHEMA, MASTER_SCHEMA
    tagged_schema = [f for f in MASTER_SCHEMA.fields if f.name != "description"]
    rows = master_rows(spark, [
        {"master_seq": 1, "site": "indeed", "company": "A", "location": "Madrid", "job_level": "entry level", "min_amount": 0.0,
         "is_remote": True, "date_posted": "2026-01-05", "job_function": "Unknown"},
        {"master_seq": 2, "site": "linkedin", "company": "Unknown", "location": "Nowhere", "job_level": "director",
         "min_amount": 10.0, "is_remote": False, "date_posted": "yesterday", "job_function": "nan"},
        {"master_seq": 3, "site": "indeed", "company": "A", "location": None, "job_level": None, "min_amount": 20.0}])
    techs = spark.createDataFrame([(1, ["aws", "sql"]), (2, ["sql"]), (3, None)], "master_seq long, technologies array<string>")
    tagged = rows.select([f.name for f in tagged_schema]).join(techs, "master_seq")
    cache = spark.createDataFrame([("Madrid", "España", "Madrid", "ok")], GEO_CACHE_SCHEMA)
    gazetteer = spark.createDataFrame([], "location string, address string, attributes map<string,string>, failed boolean")
    res = jobs.run_training_table(tagged, cache, gazetteer, f"{tmp_dir}/cache", f"{tmp_dir}/training")
    out = spark.read.parquet(res.table_path).orderBy("master_seq").collect()
    assert "job_function" in res.dropped["empty"] and "job_function" not in out[0]
    assert [(r.site_code, r.country, r.city, r.min_amount) for r in out] == [
        (0, "España", "Madrid", None), (1, "Desconocido", "Desconocido", 10.0), (0, None, None, 20.0)]
    assert [r.company_tier for r in out][1] == 1 and out[0].company_tier == out[2].company_tier
    report = {(r.report, r.item, r.item2): r.offers for r in jobs.market_report(spark.read.parquet(res.table_path)).collect()}
    assert report[("technology", "sql", None)] == 2 and report[("technology_entry", "sql", None)] == 1
    assert report[("remote_location", "España", "Madrid")] == 1 and report[("province", "Madrid", None)] == 1
    assert report[("job_level", "director", None)] == 1


def test_daily_ingest_from_search_results(spark, tmp_dir):
    import datetime as dt
    # made-up search results of one run: a city search, a remote search and a failed one
    res = spark.createDataFrame([
        (1, 1, "Data Engineer", "Madrid", False, None, "linkedin", "u1", "Data Engineer", "A", "Madrid, MD"),
        (1, 2, "Data Engineer", "Madrid", False, None, "linkedin", "u1", "Data Engineer", "A", "Madrid, MD"),
        (31, 1, "Data Engineer", "Spain", True, None, "indeed", "u2", "Data Engineer", "B", "Remote"),
        (32, 1, "Data Analyst", "Spain", True, "HTTP 429", "indeed", "u3", "Data Analyst", "C", "Remote")],
        "search_no int, position int, term string, search_city string, search_remote boolean, error string, "
        "site string, job_url string, title string, company string, location string")
    run_at = dt.datetime(2026, 3, 2, 5, 1)
    audit = jobs.run_daily_ingest_from_searches(res, f"{tmp_dir}/daily", run_at)
    out = jobs.read_daily(spark, f"{tmp_dir}/daily").orderBy("seq").collect()
    assert [(r.job_url, r.search_query, r.search_location, r.seq) for r in out] == [
        ("u1", "Data Engineer", "Madrid", 1), ("u2", "Data Engineer", "Remote (Spain)", 3)]
    assert [(a.rows, a.after_content) for a in audit] == [(3, 2)]
