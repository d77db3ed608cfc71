"""Adding runs in several goes gives the same history as all at once."""

from pyspark.sql import functions as F

from jobtide.operators.history import posting_versions
from tests.helpers import RUN1, RUN2, raw_rows


def test_history_is_extended_in_goes(spark):
    rows = [("old", 0.0, 1, RUN1), ("old", None, 2, RUN1), ("new", None, 3, RUN1), ("new", None, 4, RUN2), ("old", 5.0, 5, RUN2)]
    seen = raw_rows(spark, [{"id": "a", "title": t, "min_amount": m, "seq": s, "run_at": r} for t, m, s, r in rows]).withColumn("source_rank", F.lit(0))
    whole = posting_versions(seen)
    parts = posting_versions(seen.where(F.col("run_at") == F.lit(RUN2)), posting_versions(seen.where(F.col("run_at") == F.lit(RUN1))))
    found = [(r.version, r.title, r.min_amount, r.first_seen, r.last_seen, r.valid_to, r.sightings) for r in whole.orderBy("version").collect()]
    assert found == [(1, "old", None, RUN1, RUN1, RUN1, 2), (2, "new", None, RUN1, RUN2, RUN2, 2), (3, "old", 5.0, RUN2, RUN2, None, 1)]
    assert sorted(parts.collect(), key=lambda r: r.version) == sorted(whole.collect(), key=lambda r: r.version)
