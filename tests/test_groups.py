"""Test that per-key aggregations agree for single-partition and range-partitioned groups."""

from statistics import median_low

import pytest

from slotdraw.operators.groups import RangePartitionedGroups, SinglePartitionGroups
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "groups",
    [SinglePartitionGroups(["key"]), RangePartitionedGroups(["key"], ranges=3)],
)
def test_lower_medians_are_exact(spark, groups):
    values_by_key = [
        [7],
        [9, 2],
        [4, 0, 0],
        [5, 1, 5, 3],
        [10**14, 10**14 - 1],
        list(range(100, 0, -1)),
    ]
    expected = [
        (key, cents, median_low(values))
        for key, values in enumerate(values_by_key)
        for cents in values
    ]
    df = spark.createDataFrame(
        [row[:2] for row in expected], "key bigint, cents bigint"
    )
    medians_df = groups.lower_median(df, "cents", "median")
    assert medians_df.dtypes == [*df.dtypes, ("median", "bigint")]
    assert_same_rows(medians_df, expected)
