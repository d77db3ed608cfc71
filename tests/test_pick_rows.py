"""Whole rows picked by the keys that a pass keeps."""

from jobtide.operators import dedup


def test_each_kept_key_gives_one_whole_row(spark):
    rows = [("a", 1, "x"), ("a", 1, "x"), (None, 2, "y"), (None, None, "z"), ("b", 3, "w"), ("b", 4, "v")]
    df = spark.createDataFrame(rows, "run string, seq long, text string")
    kept = spark.createDataFrame([("a", 1), (None, 2), (None, None), ("b", 4)], "run string, seq long")
    for group in (None, "run"):
        found = sorted(r.text for r in dedup.pick_rows(df, kept, group).collect())
        assert found == ["v", "x", "y", "z"]
