"""Tests for the size estimate checked before every broadcast join."""

import pytest

from claimtrail.operators.joins import estimate_memory_bytes


@pytest.mark.parametrize(
    "nesting",
    ["text", "struct(id, text)", "array(NULL, text)", "map(id, array(struct(text)))"],
)
def test_memory_estimate_includes_strings_at_any_nesting_level(
    spark, without_broadcasts, nesting
):
    strings_df = spark.range(20).selectExpr("id", "repeat('x', 10000) AS text")
    nested_df = strings_df.selectExpr(f"IF(id < 10, {nesting}, NULL) AS `odd.name`")
    assert 100_000 < estimate_memory_bytes(nested_df) < 110_000
