"""Ingestion and monitoring jobs for the withdrawal feed. These jobs do not settle withdrawals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotdraw.functions.money import cents_to_amount
from slotdraw.functions.utc import MICROS_PER_HOUR, utc_hour
from slotdraw.operators.joins import anti_join
from slotdraw.operators.merges import get_first_deliveries
from slotdraw.operators.validation import usable_withdrawals
from slotdraw.schemas import WITHDRAWAL_FEED
from slotdraw.sources.outputs import Commit
from slotdraw.sources.tables import create_empty_df, stream_table
from slotdraw.streaming.deliveries import validate_feed, deduplicate_stream
from slotdraw.streaming.job import UpdatingJob

_KEY = WITHDRAWAL_FEED.key
# Maps each append-only output table to the filter that selects its requests.
_LANDING_FILTERS = {"withdrawals": "NOT replaces", "replacements": "replaces"}


def _to_requests(deliveries: DataFrame) -> DataFrame:
    amount = cents_to_amount("amount").alias("withdraw_amount")
    return usable_withdrawals(deliveries).select(
        *_KEY, "delivery_id", amount, "requested_at", "received_at", "hour"
    )


def _apply_replacements(withdrawals: DataFrame, replacements: DataFrame) -> DataFrame:
    return anti_join(withdrawals, replacements, _KEY).unionByName(
        get_first_deliveries(replacements, WITHDRAWAL_FEED)
    )


class FirstDeliveries(UpdatingJob):
    """Appends validated, deduplicated requests to ``withdrawals``, ready for batch settlement.

    If an earlier delivery arrives after its request was written, it goes to ``replacements`` and supersedes that row.
    """

    def __init__(self, feed: DataFrame, output_dir: str | None = None):
        # Store the hour as an integer so that scans can use it for file skipping.
        validated = validate_feed(feed, WITHDRAWAL_FEED).withColumn(
            "hour", F.unix_micros(utc_hour("requested_at"))
        )
        deduplicated = deduplicate_stream(
            validated, _KEY, first_hour=F.min("hour"), last_hour=F.max("hour")
        )
        super().__init__(deduplicated, output_dir)
        self._no_requests = _to_requests(
            create_empty_df(self.spark, deduplicated.schema)
        )

    def _open(self, commit: Commit) -> None:
        for name in _LANDING_FILTERS:
            commit.write(name, self._no_requests)

    def _apply(self, commit: Commit, batch: DataFrame) -> None:
        commit.write(
            "quarantine",
            batch.filter("reason IS NOT NULL").select(
                *WITHDRAWAL_FEED.columns, "reason"
            ),
        )
        for name, condition in _LANDING_FILTERS.items():
            commit.write(name, _to_requests(batch.filter(condition)))

    def result(self) -> DataFrame:
        return _apply_replacements(*map(self.output.appended, _LANDING_FILTERS)).drop(
            "hour"
        )


def _to_demand_rows(requests: DataFrame) -> DataFrame:
    is_late = (
        F.unix_micros("received_at") - F.unix_micros("requested_at") > MICROS_PER_HOUR
    )
    return requests.filter("hour IS NOT NULL").select(
        F.timestamp_micros("hour").alias("hour_start"),
        F.lit(1).cast("long").alias("requests"),
        is_late.cast("long").alias("late_requests"),
        F.col("withdraw_amount").cast("decimal(38,2)").alias("amount_total"),
        F.col("withdraw_amount").alias("max_amount"),
    )


class HourlyDemand(FirstDeliveries):
    """Also maintains ``hourly_demand``: requested amounts and late request counts per UTC hour of request time.

    Hourly windows never close, so late requests are always counted. Any hour that may contain a superseded
    delivery is recomputed.
    """

    def _open(self, commit: Commit) -> None:
        super()._open(commit)
        commit.write("hourly_demand", _to_demand_rows(self._no_requests))

    def _apply(self, commit: Commit, batch: DataFrame) -> None:
        super()._apply(commit, batch)
        demand = self.result().unionByName(_to_demand_rows(_to_requests(batch)))
        first_hour, last_hour = (
            batch.filter("replaces")
            .agg(F.min("first_hour"), F.max("last_hour"))
            .first()
        )
        if first_hour is not None:
            ingested = (
                self.output.appended(name).union(_to_requests(batch.filter(condition)))
                for name, condition in _LANDING_FILTERS.items()
            )
            recomputed = _to_demand_rows(
                _apply_replacements(*ingested).filter(
                    F.col("hour").between(first_hour, last_hour)
                )
            )
            demand = demand.filter(
                ~F.unix_micros("hour_start").between(first_hour, last_hour)
            ).unionByName(recomputed)
        sums = (
            F.sum(name).alias(name)
            for name in ("requests", "late_requests", "amount_total")
        )
        commit.write(
            "hourly_demand",
            demand.groupBy("hour_start").agg(
                *sums, F.max("max_amount").alias("max_amount")
            ),
        )

    def result(self) -> DataFrame:
        return self.output.latest("hourly_demand")


def stream_first_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Ingest the at-least-once withdrawal feed into a validated, deduplicated table."""
    return FirstDeliveries(
        stream_table(spark, data_dir, WITHDRAWAL_FEED, **options), output_dir
    ).finish()


def stream_hourly_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Aggregate the withdrawal feed into hourly requested amounts and late request counts."""
    return HourlyDemand(
        stream_table(spark, data_dir, WITHDRAWAL_FEED, **options), output_dir
    ).finish()
