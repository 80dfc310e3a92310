"""Test the Bloom filter that prefilters rows by another table's join keys before a shuffle."""

import pytest

from slotdraw.operators import joins
from tests.support import assert_same_rows

JOIN_KEY = ["account_id"]


@pytest.mark.parametrize("words", [1, 16, joins.BROADCAST_ROWS])
def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", words)
    left_keys = [None, -(2**63), 2**63 - 1, *range(-500, 500)]
    right_keys = [*left_keys[:3], *left_keys[3::7]]
    left_df, right_df = (
        spark.createDataFrame(list(zip(keys * 2)), "account_id bigint")
        for keys in (left_keys, right_keys)
    )
    candidates_df, unmatched_df = (
        joins.bloom_prefilter(left_df, right_df, JOIN_KEY, how)
        for how in ("left_semi", "left_anti")
    )
    assert_same_rows(
        joins.semi_join(candidates_df, right_df, JOIN_KEY),
        list(zip(right_keys[1:] * 2)),
    )
    assert_same_rows(candidates_df.union(unmatched_df), left_df)


def test_bloom_prefilter_has_low_false_positive_rate(spark):
    df = spark.range(100_000).toDF(*JOIN_KEY)
    assert (
        1000
        <= joins.bloom_prefilter(
            df, df.filter("account_id % 100 = 0"), JOIN_KEY
        ).count()
        < 1010
    )
