"""Streams give the batch result whatever the micro-batch split, with late rows, restarts and replays."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from jobtide.operators import dedup, geo, merge, reports, tagging
from jobtide.plans import jobs
from jobtide.sources.tables import master_postings, postings_raw, read_table
from jobtide.streaming import daily as ds
from jobtide.streaming import state_tables
from jobtide.streaming.sources import posting_files_stream


def _landing_files(data_dir, landing, groups=6, late_share=0.1, seed=3):
    """Split the raw table into files of whole runs, in run order, plus two files of late rows.

    Late rows are taken out of their run's file and arrive after all later runs.
    Returns the file paths in arrival order (not yet in ``landing``).
    """
    t = pq.read_table(f"{data_dir}/sf0.001/postings_raw.parquet")
    df = t.to_pandas()
    runs = sorted(df.run_at.unique())
    rng = random.Random(seed)
    late_idx = set(rng.sample(range(len(df)), int(len(df) * late_share)))
    df["late"] = [i in late_idx for i in range(len(df))]
    files = []
    chunk = max(1, len(runs) // groups)
    for g in range(0, len(runs), chunk):
        part = df[df.run_at.isin(runs[g:g + chunk]) & ~df.late]
        files.append(part)
    late = df[df.late]
    files.append(late.iloc[: len(late) // 2])
    files.append(late.iloc[len(late) // 2:])
    os.makedirs(landing, exist_ok=True)
    out = []
    for i, part in enumerate(files):
        path = f"{landing}/part-{i:03d}.parquet.pending"
        pq.write_table(pa.Table.from_pandas(part.drop(columns=["late"]), schema=t.schema, preserve_index=False), path)
        out.append(path)
    return out


def _release(paths, upto):
    """Make the first ``upto`` files visible to the stream, in order of arrival."""
    for i, p in enumerate(paths[:upto]):
        if os.path.exists(p):
            final = p.removesuffix(".pending")
            os.rename(p, final)
            os.utime(final, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def _stream(spark, landing):
    return posting_files_stream(spark, landing, glob="*.parquet", max_files_per_trigger=1)


def _seq_multiset(df):
    return sorted(r.seq for r in df.select("seq").collect())


def test_daily_stream_equals_batch_with_late_rows_and_restart(spark, data_dir, tmp_dir):
    landing, root = f"{tmp_dir}/landing", f"{tmp_dir}/state"
    paths = _landing_files(data_dir, landing)
    _release(paths, 3)
    h = ds.stream_daily_ingest(_stream(spark, landing), root)
    first = h.read_daily(spark).count()
    assert first > 0
    _release(paths, len(paths))
    h = ds.stream_daily_ingest(_stream(spark, landing), root)
    expected = jobs.daily_rows(postings_raw(spark, f"{data_dir}/sf0.001"))
    assert _seq_multiset(h.read_daily(spark)) == _seq_multiset(expected)


def test_daily_batch_replay_changes_nothing(spark, data_dir, tmp_dir):
    raw = postings_raw(spark, f"{data_dir}/sf0.001")
    h = ds.DailyIngestStream(f"{tmp_dir}/state")
    h(raw, 0)
    once = _seq_multiset(h.read_daily(spark))
    h(raw, 0)
    assert _seq_multiset(h.read_daily(spark)) == once == _seq_multiset(jobs.daily_rows(raw))


def test_rows_of_runs_are_not_shuffled_however_large_the_table(spark, data_dir, tmp_dir):
    h = ds.DailyIngestStream(f"{tmp_dir}/state")
    h(postings_raw(spark, f"{data_dir}/sf0.001"), 0)
    daily = h.read_daily(spark)
    day = daily.agg(F.min("scrape_date")).first()[0]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if no table were small
    try:
        rows = ds.rows_of_runs(daily, daily.where(F.col("scrape_date") == day).select(*ds.PART))
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning" not in plan
        assert _seq_multiset(rows) == _seq_multiset(daily.where(F.col("scrape_date") == day))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_stream_aggregates_equal_batch(spark, data_dir, tmp_dir):
    base = f"{data_dir}/sf0.001"
    landing, root = f"{tmp_dir}/landing", f"{tmp_dir}/state"
    paths = _landing_files(data_dir, landing, groups=3)
    _release(paths, len(paths))
    d = jobs.tech_dictionary(read_table(spark, base, "tag_pages"), read_table(spark, base, "stop_words"))
    m = tagging.DictionaryMatcher.fetch(d)
    aggs = {"tech": lambda daily: ds.per_run_counts(["technology"], "technology")(
                m.tag(daily, "description", "technology")),
            "site": ds.per_run_counts(["site"], out="kept")}
    h = ds.stream_daily_ingest(_stream(spark, landing), root, aggs)
    kept = jobs.daily_rows(postings_raw(spark, base))
    tech_batch = {(r.technology, r.offers) for r in reports.tech_counts(m.tag(kept, "description")).collect()}
    tech_stream = {(r.technology, r.offers) for r in ds.summed(h.read_aggregate(spark, "tech"), ["technology"]).collect()}
    assert tech_stream == tech_batch
    site_batch = {tuple(r) for r in kept.groupBy("scrape_date", "site").count().collect()}
    site_stream = {tuple(r) for r in ds.summed(h.read_aggregate(spark, "site"), ["scrape_date", "site"], "kept").collect()}
    assert site_stream == site_batch


def test_run_counts_compute_each_list_once(spark):
    rows = spark.createDataFrame([("2026-01-01", "050100", t) for t in ("java,sql", "sql", "", None)], "scrape_date string, run string, text string")
    listed = rows.withColumn("word", F.filter(F.split("text", ","), lambda w: w != ""))
    counts = ds.per_run_counts(["word"], "word")(listed)
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert sorted((r.word, r.offers) for r in counts.collect()) == [("java", 1), ("sql", 2)]


def _run_files(data_dir, landing):
    t = pq.read_table(f"{data_dir}/sf0.001/postings_raw.parquet")
    df = t.to_pandas()
    paths = []
    os.makedirs(landing, exist_ok=True)
    for i, (run, part) in enumerate(sorted(df.groupby("run_at"), key=lambda x: x[0])):
        if i >= 12:
            break
        p = f"{landing}/run-{i:03d}.parquet.pending"
        pq.write_table(pa.Table.from_pandas(part, schema=t.schema, preserve_index=False), p)
        paths.append(p)
    return paths, sorted(df.run_at.unique())[:12]


def test_master_stream_equals_batch_and_restart(spark, data_dir, tmp_dir):
    base = f"{data_dir}/sf0.001"
    landing, root = f"{tmp_dir}/landing", f"{tmp_dir}/state"
    paths, runs = _run_files(data_dir, landing)
    master = master_postings(spark, base)
    _release(paths, 5)
    state_tables.stream_master_append(_stream(spark, landing), master, root)
    _release(paths, len(paths))
    out = state_tables.stream_master_append(_stream(spark, landing), master, root)
    new = postings_raw(spark, base).where(F.col("run_at").isin(*[r.to_pydatetime() for r in runs]))
    expected = merge.merge_into_master(master, new)
    key = lambda df: sorted((r.id, r.job_url, r.seq, r.master_seq) for r in df.collect())
    assert key(out) == key(expected)


def test_geo_fill_stream_equals_refresh(spark, data_dir, tmp_dir):
    base = f"{data_dir}/sf0.001"
    landing, root = f"{tmp_dir}/landing", f"{tmp_dir}/state"
    paths = _landing_files(data_dir, landing, groups=3)
    _release(paths, 2)
    cache, gaz = read_table(spark, base, "geo_cache"), read_table(spark, base, "gazetteer")
    state_tables.stream_geo_cache_fill(_stream(spark, landing), cache, gaz, root)
    _release(paths, len(paths))
    out = state_tables.stream_geo_cache_fill(_stream(spark, landing), cache, gaz, root)
    expected = geo.refresh(postings_raw(spark, base), cache, gaz)
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in expected.collect())
    assert out.groupBy("location").count().where("count > 1").count() == 0


def test_monthly_stream_equals_batch_compaction(spark, data_dir, tmp_dir):
    landing, root = f"{tmp_dir}/landing", f"{tmp_dir}/state"
    paths = _landing_files(data_dir, landing, groups=4)
    _release(paths, 2)
    ds.stream_daily_ingest(_stream(spark, landing), root, monthly=True)
    _release(paths, len(paths))
    h = ds.stream_daily_ingest(_stream(spark, landing), root, monthly=True)
    got = {(r.seq, r.month, r.is_final) for r in h.read_monthly(spark).collect()}
    raw = postings_raw(spark, f"{data_dir}/sf0.001")
    kept = dedup.dedup_daily_then_monthly(raw)
    newest = raw.agg(F.max(F.date_format("scrape_date", "yyyy-MM"))).first()[0]
    want = {(r.seq, f"{r.month[5:]}-{r.month[:4]}", r.month < newest) for r in kept.collect()}
    assert got == want


def test_master_stream_with_a_run_split_out_of_order_and_an_empty_start(spark, tmp_dir):
    from tests.helpers import master_rows, raw_rows
    master = master_rows(spark, [{"id": "a", "job_url": "u", "title": "old", "master_seq": 1}])
    batches = [[{"seq": 3, "id": "a", "job_url": "u", "title": "known"}], [{"seq": 2, "id": "b", "job_url": "v", "title": "second"}],
               [{"seq": 1, "id": "b", "job_url": "v", "title": "first"}]]
    os.makedirs(f"{tmp_dir}/landing")
    for i, rows in enumerate(batches):
        pq.write_table(raw_rows(spark, rows).toArrow(), f"{tmp_dir}/landing/{i}.parquet")
        out = state_tables.stream_master_append(_stream(spark, f"{tmp_dir}/landing"), master, f"{tmp_dir}/state")
    assert sorted(r.title for r in out.collect()) == ["first", "old"]


def test_streams_read_tables_stored_as_folders(spark, data_dir, tmp_dir):
    from jobtide.plans import queries
    for table in ("postings_raw", "master_postings"):
        spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").repartition(3).write.parquet(f"{tmp_dir}/{table}.parquet")
    assert _seq_multiset(queries.stream_daily_ingest(spark, tmp_dir)) == _seq_multiset(queries.daily_ingest(spark, tmp_dir))
    key = lambda df: sorted((r.id, r.job_url or "", r.seq or 0) for r in df.collect())
    assert key(queries.stream_master_append(spark, tmp_dir)) == key(queries.master_append(spark, tmp_dir))
