"""Properties of the dedup, merge and join operators on generated rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from jobtide.operators import dedup, encoding, merge
from tests.helpers import raw_rows

small = st.sampled_from(["u1", "u2", "u3", None])
key_part = st.sampled_from(["A", "a", "A ", None])
run = st.sampled_from([dt.datetime(2026, 1, 1, 5, 1), dt.datetime(2026, 1, 1, 17, 12), dt.datetime(2026, 2, 3, 5, 1)])
row = st.tuples(small, key_part, key_part, run, st.sampled_from(["x", "y", None]))
rows = st.lists(row, min_size=1, max_size=25)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _df(spark, rs):
    return raw_rows(spark, [{"seq": i, "job_url": u, "title": t, "company": c, "run_at": r, "location": "L",
                             "id": idv} for i, (u, t, c, r, idv) in enumerate(rs)])


def _seqs(df):
    return sorted(r.seq for r in df.select("seq").collect())


@SETTINGS
@given(rs=rows)
def test_cascade_idempotent_and_partition_independent(spark, rs):
    df = _df(spark, rs)
    once = dedup.dedup_cascade(df)
    assert _seqs(dedup.dedup_cascade(once)) == _seqs(once)
    assert _seqs(dedup.dedup_cascade(df.repartition(5))) == _seqs(once)
    daily = dedup.dedup_per_run(df)
    assert _seqs(dedup.dedup_per_run(daily)) == _seqs(daily)


@SETTINGS
@given(rs=rows)
def test_per_run_dedup_ignores_other_runs(spark, rs):
    df = _df(spark, rs)
    whole = set(_seqs(dedup.dedup_per_run(df)))
    runs = {r for (_, _, _, r, _) in rs}
    parts = set()
    for r in runs:
        parts |= set(_seqs(dedup.dedup_per_run(df.where(df.run_at == r))))
    assert whole == parts


@SETTINGS
@given(rs=rows, ms=st.lists(st.tuples(st.sampled_from(["x", "y", None]), small), max_size=6, unique=True))
def test_master_append_twice_changes_nothing(spark, rs, ms):
    new = _df(spark, rs)
    master = raw_rows(spark, [{"id": i, "job_url": u, "seq": 1000 + n} for n, (i, u) in enumerate(ms)])
    once = merge.merge_into_master(master, new)
    twice = merge.merge_into_master(once, new)
    assert sorted(r.seq for r in twice.collect()) == sorted(r.seq for r in once.collect())
    assert once.count() == master.count() + merge.inserted_rows(master, new).count()


@SETTINGS
@given(rs=rows)
def test_tier_join_preserves_rows(spark, rs):
    df = _df(spark, rs)
    assert encoding.company_tiers(df).count() == df.count()
    assert encoding.first_seen_codes(df, "job_url", "seq", "c").count() == df.count()
