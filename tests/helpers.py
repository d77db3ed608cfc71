"""Small hand-built inputs with the declared posting schemas."""

import datetime as dt

from jobtide.schemas import MASTER_SCHEMA, POSTINGS_RAW_SCHEMA

RUN1 = dt.datetime(2026, 1, 1, 5, 1)
RUN2 = dt.datetime(2026, 1, 2, 5, 1)


def raw_rows(spark, rows, schema=POSTINGS_RAW_SCHEMA):
    """Rows given as dicts; absent columns are null. ``run_at`` defaults to RUN1."""
    names = [f.name for f in schema.fields]
    out = []
    for r in rows:
        r = dict(r)
        if "run_at" in names:
            r.setdefault("run_at", RUN1)
            r.setdefault("scrape_date", r["run_at"].date())
        if "site" in names:
            r.setdefault("site", "linkedin")
        out.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(out, schema)


def master_rows(spark, rows):
    return raw_rows(spark, rows, MASTER_SCHEMA)


def dedup_rows(spark, triples, run_at=RUN1):
    """(seq, job_url, content) triples; content stands for the title, company and location are fixed."""
    return raw_rows(spark, [{"seq": s, "job_url": u, "title": c, "company": "X", "location": "L",
                             "run_at": run_at} for s, u, c in triples])
