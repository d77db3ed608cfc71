"""Versioned tables: merges that copy nothing, and changes that break off or collide."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobtide.operators import merge
from jobtide.plans import closing as closings
from jobtide.plans import master as m
from jobtide.plans import queries
from jobtide.sources.tables import master_postings, postings_raw, table_path
from jobtide.sources.versions import VersionConflict, VersionedTable
from tests.helpers import RUN1, RUN2, master_rows, raw_rows

RUN3 = dt.datetime(2026, 1, 3, 5, 1)


def small_master(spark, root):
    table = m.master_table(spark, root)
    table.commit(table.write_parts(master_rows(spark, [{"id": "a", "job_url": None, "master_seq": 1}, {"id": None, "job_url": "a", "master_seq": 2}])))
    return table


def keys(df):
    return sorted((r.id or "", r.job_url or "", r.seq or 0) for r in df.select("id", "job_url", "seq").collect())


def test_merge_writes_only_inserted_rows(spark, tmp_dir):
    table = small_master(spark, tmp_dir)
    before = table.manifest()["parts"]
    new = raw_rows(spark, [{"id": "a", "job_url": None, "seq": 1}, {"id": "b", "job_url": "u", "seq": 2}, {"id": "b", "job_url": "u", "seq": 3},
                           {"id": "b", "job_url": "u", "seq": 4, "run_at": RUN2}, {"id": "c", "job_url": "u", "seq": 5, "run_at": RUN2}])
    audit = m.merge_files(table, new)
    assert [tuple(r) for r in audit] == [(RUN1, 3, 2, 1), (RUN2, 2, 2, 1)]
    parts = table.manifest()["parts"]
    assert parts[:1] == before and len(parts) == 2 and table.read(parts=parts[1:]).count() == 2
    assert keys(table.read()) == [("", "a", 0), ("a", "", 0), ("b", "u", 2), ("c", "u", 5)]
    assert table.read(1).count() == 2 and table.version() == 2
    assert all(r.inserted == 0 for r in m.merge_files(table, new)) and table.read().count() == 4


def test_looking_for_known_keys_reads_no_texts(spark, tmp_dir, data_dir):
    table = m.master_table(spark, tmp_dir)
    table.commit(table.adopt(table_path(f"{data_dir}/sf0.001", "master_postings")))
    new = postings_raw(spark, f"{data_dir}/sf0.001")
    plan = m.absent(new, table)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 3 and sum("master_postings" in s for s in scans) == 0 and any("ReadSchema: struct<key_a:bigint,key_b:bigint>" in s for s in scans)


def test_merge_equals_the_plain_merge(spark, tmp_dir, data_dir):
    base = f"{data_dir}/odd"
    table = m.master_table(spark, tmp_dir)
    table.commit(table.adopt(table_path(base, "master_postings")))
    m.merge_files(table, postings_raw(spark, base))
    assert keys(table.read()) == keys(merge.merge_into_master(master_postings(spark, base), postings_raw(spark, base)))


def test_a_merge_that_breaks_off_changes_nothing(spark, tmp_dir):
    table = small_master(spark, tmp_dir)
    broken = raw_rows(spark, [{"id": "z", "job_url": "z", "seq": 1}]).withColumn("title", F.raise_error(F.lit("made up for the test")).cast("string"))
    with pytest.raises(Exception, match="made up"):
        m.merge_files(table, broken)
    assert table.version() == 1 and table.read().count() == 2


def test_changes_that_collide(spark, tmp_dir):
    table = small_master(spark, tmp_dir)
    parts = table.write_parts(master_rows(spark, [{"id": "x", "master_seq": 3}]))
    table.commit(parts, base=1)
    with pytest.raises(VersionConflict):
        table.commit(parts, base=1)
    assert not table._publish({**table.manifest(), "parts": []}) and table.read().count() == 3
    assert VersionedTable(spark, f"{tmp_dir}/none").manifest()["parts"] == []


def test_faulty_runs_leave_no_trace(spark, tmp_dir):
    rows = [{"id": "b", "job_url": "u", "seq": 1}, {"id": "c", "job_url": None, "seq": 2, "run_at": RUN2}, {"id": "d", "job_url": "u", "seq": 3, "run_at": RUN2},
            {"id": "c", "job_url": None, "seq": 4, "run_at": RUN3}, {"id": "c", "job_url": None, "seq": 5, "run_at": RUN3}, {"id": "a", "seq": 6, "run_at": RUN3}]
    new, sound = raw_rows(spark, rows), raw_rows(spark, [r for r in rows if r.get("run_at") != RUN2])
    table, other = small_master(spark, f"{tmp_dir}/all"), small_master(spark, f"{tmp_dir}/sound")
    m.merge_files(table, new)
    m.merge_files(other, sound)
    done = m.take_out_runs(table, [RUN2], new)
    assert (done.removed, done.restored) == (2, 1)
    assert keys(table.read()) == keys(other.read()) and table.read(2).count() == 5
    assert m.take_out_runs(table, [RUN2], new) == m.Correction() and table.version() == 3


def test_a_run_that_arrives_during_a_closing_survives(spark, tmp_dir):
    daily, monthly = VersionedTable(spark, f"{tmp_dir}/daily"), VersionedTable(spark, f"{tmp_dir}/monthly")

    def add(*rows):
        daily.commit(daily.write_parts(raw_rows(spark, list(rows)), F.col("run_at")))

    def stored(table):
        return sorted(r.seq for r in table.read().collect()) if table.manifest()["parts"] else []

    february = dt.datetime(2026, 2, 1, 5, 1)
    add({"seq": 1, "job_url": "a", "title": "x"}, {"seq": 2, "job_url": "b", "title": "y"}, {"seq": 9, "job_url": "a", "run_at": february})
    closing = closings.write_final_months(daily, monthly, dt.date(2026, 2, 5))
    add({"seq": 3, "job_url": "a", "title": "z", "run_at": RUN2}, {"seq": 4, "job_url": "c", "title": "w", "run_at": RUN2})
    assert closings.retire(daily, closing) == ["2026-01-01-05-01-00"]
    assert stored(daily) == [3, 4, 9] and stored(monthly) == [1, 2]
    closings.retire(daily, closings.write_final_months(daily, monthly, dt.date(2026, 2, 5)))
    assert stored(daily) == [9] and stored(monthly) == [1, 2, 4]
    assert closings.write_final_months(daily, monthly, dt.date(2026, 2, 5)) == closings.Closing([], [])


def test_master_undo_query_equals_merging_without_the_faulty_runs(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    first, last = queries.FAULTY_DAYS
    sound = postings_raw(spark, base).where(~F.to_date("run_at").between(F.lit(first), F.lit(last)))
    out = queries.master_undo(spark, base)
    assert keys(out) == keys(merge.merge_into_master(master_postings(spark, base), sound))
    before = merge.merge_into_master(master_postings(spark, base), postings_raw(spark, base))
    assert keys(out.where("restored")) == keys(out.join(before.where("seq IS NOT NULL").select("seq"), "seq", "left_anti").where("seq IS NOT NULL"))
