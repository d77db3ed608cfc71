"""Years of experience and learning order, against plain Python over small made-up postings."""

import random

from jobtide.operators import demands, dedup
from jobtide.plans import jobs
from jobtide.sources.tables import postings_raw
from tests.helpers import master_rows

TERMS = [("python", False), ("sql", False), ("go", True), ("aws", False), (".net", False)]


def test_years_cover_their_clause(spark):
    texts = {
        1: "3 años con Python. SQL deseable",
        2: "5+ YEARS of SQL and python, 2 an\u0303os aws; go",
        3: "21 years SQL, 0 years SQL, 1.5 years SQL, 1,5 years SQL, x5 years SQL, 5 yearsold SQL, 5years SQL",
        4: "4 years sql\npython 05 years .NET",
        5: "9 years sql and later 2 years sql",
        6: None, 7: "", 8: "3 years of \u0001 go.Python", 9: "1 year python 20 year sql.",
    }
    rows = master_rows(spark, [{"master_seq": k, "description": t, "job_level": "associate" if k == 5 else None} for k, t in texts.items()])
    out = {(r.technology, r.job_level): (r.offers, r.median_years)
           for r in demands.experience_required(rows, spark.createDataFrame(TERMS, "term string, case_sensitive boolean")).collect()}
    assert out == {("python", None): (3, 3.0), ("sql", None): (3, 5.0), ("aws", None): (1, 2.0), (".net", None): (1, 5.0),
                   ("sql", "associate"): (1, 2.0)}


def _path(lists):
    known, steps = set(), []
    while left := sorted({t for x in lists for t in x} - known):
        def covered(t):
            return sum(set(x) <= known | {t} for x in lists)
        open_lists = [x for x in lists if not set(x) <= known]
        best = min(left, key=lambda t: (-covered(t), -sum(t in x for x in open_lists), t))
        steps.append((len(steps) + 1, best, covered(best), covered(best) / len(lists)))
        known.add(best)
    return steps


def test_learning_path_equals_trying_every_technology(spark, tmp_dir):
    rng = random.Random(4)
    for n, size in enumerate((0, 1, 60)):
        lists = [rng.sample("abcdefghijk", rng.randint(1, 5)) for _ in range(size)] + [["a", "a"], []] * (size > 1)
        df = spark.createDataFrame([(x,) for x in [*lists, None]], "technologies array<string>")
        assert [tuple(r) for r in demands.learning_path(df, f"{tmp_dir}/{n}").collect()] == _path(lists)


def test_ingest_report_equals_the_audit(spark, data_dir, tmp_dir):
    for folder in ("odd", "sf0.001"):
        raw = postings_raw(spark, f"{data_dir}/{folder}")
        report = jobs.run_daily_ingest(raw, f"{tmp_dir}/{folder}")
        assert [tuple(r) for r in report] == [tuple(r) for r in dedup.run_audit(raw).orderBy("run_at").collect()]
        daily = jobs.read_daily(spark, f"{tmp_dir}/{folder}").select(raw.columns)
        assert sorted(map(str, daily.collect())) == sorted(map(str, jobs.daily_rows(raw).collect()))
