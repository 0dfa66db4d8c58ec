"""Column functions on values made up for these tests."""

from __future__ import annotations

from pitwall.functions import columns


def test_only_whole_digit_strings_are_a_track_status(spark):
    texts = ["1", "024", "12\n", "", " 1", "1.0", "-1", "x", "99999999999", None]
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select(columns.digits_to_int("s").alias("n")).collect()
    assert [r.n for r in rows] == [1, 24] + [None] * 8
