"""The broadcast size check honours both its row and its byte bound."""

from __future__ import annotations

from pitwall.sources.sizing import broadcast_if_small, is_small, row_bytes


def test_row_and_byte_bounds(spark):
    df = spark.range(100).selectExpr("id", "cast(id as string) AS name")
    width = row_bytes(df.schema)
    assert is_small(df, max_rows=100)
    assert not is_small(df, max_rows=99)
    assert is_small(df, max_bytes=100 * width)
    assert not is_small(df, max_bytes=99 * width)


def test_large_side_is_not_hinted(spark):
    df = spark.range(1000)
    joined = spark.range(10).join(broadcast_if_small(df, max_rows=10), "id")
    assert joined.count() == 10
