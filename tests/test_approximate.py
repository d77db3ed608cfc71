"""Approximate queries stay within their stated bounds of the exact answers."""

import math
from jobtide.plans import queries


def _exact_quantile(xs, q):
    xs = sorted(xs)
    h = (len(xs) - 1) * q
    f = math.floor(h)
    return xs[f] + (h - f) * (xs[min(f + 1, len(xs) - 1)] - xs[f])


def test_approx_thresholds_between_neighbouring_quantiles(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        base = f"{data_dir}/{folder}"
        counts = [r.offers for r in queries._company_counts_clean(spark, base).collect()]
        r = queries.approx_company_thresholds(spark, base).first()
        assert _exact_quantile(counts, 0.015) - 1e-9 <= r.lo_quantile <= _exact_quantile(counts, 0.035) + 1e-9
        assert _exact_quantile(counts, 0.965) - 1e-9 <= r.hi_quantile <= _exact_quantile(counts, 0.985) + 1e-9
        assert min(counts) <= r.lo_quantile <= r.hi_quantile <= max(counts)
