"""Inputs are cast to their declared types independently of the session time zone."""

from slotdraw.schemas import Table
from tests.datasets import MONDAY
from tests.support import assert_same_rows


def test_timestamp_ntz_is_interpreted_as_utc(spark):
    ntz_df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2025-03-03 00:00:00.000001' AS received_at"
    )
    conformed_df = Table("arrivals", {"received_at": "timestamp"}).conform(ntz_df)
    assert_same_rows(conformed_df, [(MONDAY.replace(microsecond=1),)])
