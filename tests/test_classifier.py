"""The level classifier learns a level that the features determine, measured on held-out rows."""

import random

from pyspark.sql import functions as F

from jobtide.plans import classifier


def test_learns_level_from_technologies_and_fills_missing(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        level = rng.choice(["entry level", "mid-senior level", "director"])
        techs = {"entry level": ["python", "sql"], "mid-senior level": ["kubernetes", "go"],
                 "director": ["budget", "strategy"]}[level]
        rows.append((i, level if i % 7 else None, techs + [rng.choice(["git", "aws", "docker"])],
                     rng.choice(["Data Engineer", "Data Analyst"]), rng.randint(0, 2), rng.randint(0, 2),
                     rng.random() < 0.3))
    rows.append((600, None, None, None, None, None, None))  # odd row: every feature missing
    df = spark.createDataFrame(rows, "master_seq long, job_level string, technologies array<string>, "
                                     "search_query string, site_code int, company_tier int, is_remote boolean")
    filled, acc = classifier.fill_levels(df)
    assert acc > 0.95
    out = filled.collect()
    assert len(out) == df.count()
    assert all(r.level_filled is not None for r in out)
    assert all(r.level_filled == r.job_level for r in out if r.job_level is not None)
    assert filled.where(F.col("job_level").isNull()).count() == df.where(F.col("job_level").isNull()).count()


def test_without_any_level_nothing_is_filled(spark):
    df = spark.createDataFrame([(1, ["sql"])], "master_seq long, technologies array<string>")
    filled, acc = classifier.fill_levels(df)
    assert acc is None and [tuple(r) for r in filled.collect()] == [(1, None, None, None)]
