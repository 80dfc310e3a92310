"""Approximate statistics for planning runs, computed from mergeable sketches and account samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotdraw.functions.money import cents_to_amount
from slotdraw.functions.utc import utc_day
from slotdraw.operators.settlement import Settlement
from slotdraw.plans.controls import OUTCOME
from slotdraw.plans.inputs import load_settlement, load_slots, load_withdrawals
from slotdraw.schemas import WITHDRAWAL_FEED, WITHDRAWALS
from slotdraw.sources.scratch import materialize_for_lookup, materialize_with_metrics
from slotdraw.sources.tables import read_table

PERCENTILES = [1, 25, 50, 75, 90, 99]
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000
# 2**14 HyperLogLog buckets give a standard error of 0.8%.
HLL_LOG_BUCKETS = 14
DAYS_PER_WEEK = 7
# This many counters keep the count error below 0.1% of all rows, so a 0.4% threshold finds every
# account above 0.5% and none below 0.3%.
HEAVY_HITTER_COUNTERS = 5000
HEAVY_HITTER_MIN_SHARE = 0.004
SKETCH_MERGE_GROUPS = 1024
SAMPLED_ACCOUNTS = 10_000


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles separately for paid and failed withdrawals."""
    outcomes = load_settlement(spark, data_dir).outcomes("paid", "amount")
    by_outcome = outcomes.groupBy(F.expr(OUTCOME)).agg(
        F.count("*").alias("withdrawal_count"),
        F.percentile_approx(
            "amount", [percent / 100 for percent in PERCENTILES], QUANTILE_ACCURACY
        ).alias("cents"),
    )
    quantiles = F.inline(F.arrays_zip(F.lit(PERCENTILES).alias("percent"), "cents"))
    quantile_rows = by_outcome.select("outcome", "withdrawal_count", quantiles)
    return quantile_rows.select(
        "outcome",
        "percent",
        "withdrawal_count",
        cents_to_amount("cents").alias("amount"),
    )


def approx_daily_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts in the feed per UTC day and per trailing week.

    The feed is read once: weekly estimates come from the union of the daily sketches.
    """
    feed = read_table(spark, data_dir, WITHDRAWAL_FEED).filter("account_id IS NOT NULL")
    daily_sketches = feed.groupBy(utc_day("received_at").alias("day")).agg(
        F.count("*").alias("deliveries"),
        F.hll_sketch_agg("account_id", HLL_LOG_BUCKETS).alias("sketch"),
    )
    exploded_sketches = daily_sketches.withColumn(
        "days_later", F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_WEEK - 1)))
    )
    is_same_day = F.col("days_later") == 0
    estimates = exploded_sketches.groupBy(
        F.date_add("day", "days_later").alias("received_date")
    ).agg(
        F.max(F.when(is_same_day, F.col("deliveries"))).alias("deliveries"),
        F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
            "day_accounts"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_accounts"),
    )
    return estimates.filter("deliveries IS NOT NULL")


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts (about 0.5% or more of all withdrawals) and their estimated counts.

    Only frequent-items sketches are shuffled, and they are merged in two stages.
    """
    withdrawals = read_table(spark, data_dir, WITHDRAWALS).filter(
        "account_id IS NOT NULL"
    )
    num_counters = F.lit(HEAVY_HITTER_COUNTERS)
    partial_sketches = (
        withdrawals.withColumn("group", F.spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("account_id"), num_counters
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), num_counters).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_rows"),
    )
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), num_counters)
    heavy_hitters = merged_sketch.select(F.inline(top_k), "total_rows").filter(
        F.col("count") >= F.col("total_rows") * HEAVY_HITTER_MIN_SHARE
    )
    return heavy_hitters.selectExpr(
        "item AS account_id", "count AS estimated_rows", "total_rows"
    )


def sampled_failure_share(
    spark: SparkSession, data_dir: str, sample_size: int = SAMPLED_ACCOUNTS
) -> DataFrame:
    """Estimate the fraction of accounts with a failed withdrawal by settling a sample of whole accounts.

    Selecting the accounts with the lowest hashes makes the sample uniform and deterministic.
    """
    withdrawals = load_withdrawals(spark, data_dir)
    accounts, account_metrics = materialize_with_metrics(
        withdrawals.select("account_id").distinct()
    )
    sample = materialize_for_lookup(
        accounts.orderBy(F.xxhash64("account_id"), "account_id").limit(sample_size)
    )
    slots = load_slots(spark, data_dir).drop("status")
    settlement = Settlement(
        *(df.join(sample, "account_id", "left_semi") for df in (slots, withdrawals))
    )
    failure_flags = (
        settlement.outcomes("paid")
        .groupBy("account_id")
        .agg(F.expr("bool_or(NOT paid) AS failing"))
    )
    return failure_flags.selectExpr(
        f"bigint({account_metrics['rows']}) AS accounts",
        "count(*) AS sampled_accounts",
        "avg(double(failing)) AS failing_share",
    )
