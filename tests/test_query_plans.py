"""Tests for physical plan properties that cannot be verified from results on small inputs."""

import re

import pytest

from slotdraw import settlement_report
from slotdraw.operators.csv_records import CsvFiles, extract_headers
from slotdraw.operators.groups import find_hot_accounts
from slotdraw.operators.joins import lookup_join, bloom_prefilter
from slotdraw.plans import data_quality, funding, ledger, reports, what_if
from slotdraw.schemas import BALANCES, WITHDRAWAL_LINES, WITHDRAWALS
from slotdraw.sources.tables import read_table
from tests.support import hot_key_threshold, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def find_exchanges(plan):
    return re.findall(r"^\(\d+\) (\w*Exchange)", plan, re.MULTILINE)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "job",
    [
        reports.withdrawal_report,
        ledger.withdrawal_outcomes,
        ledger.unaffected_slots,
        funding.single_withdrawal_quotes,
        data_quality.unusual_withdrawals,
    ],
)
def test_filters_are_pushed_down_and_inputs_are_shuffled_once(
    spark, shared, plan_of, job
):
    plan = plan_of(job(spark, shared.folder))
    assert find_exchanges(plan) == ["Exchange"]
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(withdraw_amount", plan)
    assert not re.search("Join|Cartesian|BatchEvalPython", plan)


@pytest.mark.parametrize(
    "job, shuffles, joins",
    [
        (what_if.status_policy_impact, 2, []),
        (what_if.resettle_after_changes, 5, ["LeftOuter"]),
    ],
)
def test_comparison_does_not_recompute_account_selection_per_settlement(
    spark, odd, plan_of, job, shuffles, joins
):
    """Each settlement requires one shuffle. Applying corrections adds an aggregation and an outer join."""
    with settings(spark, NO_BROADCAST_CONF):
        plan = plan_of(job(spark, odd.folder))
    assert (
        find_exchanges(plan) == ["Exchange"] * shuffles
        and re.findall(r"Join type: (\w+)", plan) == joins
    )


def test_bloom_prefilter_does_not_shuffle_probe_side(spark, plan_of):
    probe_df, build_df = (spark.range(size).toDF("account_id") for size in (1000, 10))
    with settings(spark, NO_BROADCAST_CONF):
        plan = plan_of(bloom_prefilter(probe_df, build_df, ["account_id"]))
    assert (
        find_exchanges(plan) == ["Exchange", "BroadcastExchange"]
        and "BroadcastHashJoin LeftSemi" in plan
    )


def test_both_medians_share_one_sort(spark, odd, plan_of):
    plan = plan_of(data_quality.unusual_withdrawals(spark, odd.folder))
    assert len(re.findall(r"^\(\d+\) Sort", plan, re.MULTILINE)) == 1


def test_only_keys_above_threshold_are_hot(spark):
    df = spark.range(90_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 10 END AS account_id"
    )
    with hot_key_threshold(spark, 10_000):
        hot_accounts = find_hot_accounts(df)
    assert [row.account_id for row in hot_accounts.table.collect()] == [-1]
    assert hot_accounts.rows == pytest.approx(30_000, rel=0.1)


def test_lookup_join_supports_aqe_skew_join(spark, plan_of):
    df = spark.range(300_000, numPartitions=8).selectExpr(
        "IF(id % 4 = 0, id, 0) AS account_id", "hash(id) AS filler"
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_conf):
        joined_df = lookup_join(
            df, df.groupBy("account_id").count(), ["account_id"], "left"
        )
        total_df = joined_df.selectExpr("sum(count + filler)")
        total_df.collect()
        assert "skew=true" in plan_of(total_df)


def test_hot_key_is_detected_in_highly_compressed_input(spark, tmp_path):
    spark.range(1_500_000).selectExpr("7L AS account_id").write.parquet(
        f"{tmp_path}/rows"
    )
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 100_000
    assert find_hot_accounts(spark.read.parquet(f"{tmp_path}/rows")).ranges() > 1


def test_csv_header_join_does_not_shuffle_or_broadcast_lines(spark, shared, plan_of):
    lines_df = read_table(spark, shared.folder, WITHDRAWAL_LINES)
    assert re.search(
        r"Exchange \(\d+\)\n\W+\w+Aggregate",
        headers_plan := plan_of(extract_headers(lines_df)),
    )
    assert find_exchanges(headers_plan) == ["Exchange"]
    records_plan = plan_of(CsvFiles(lines_df, WITHDRAWALS).records())
    assert (
        find_exchanges(records_plan) == ["BroadcastExchange"]
        and "BuildRight" in records_plan
    )


def test_ordered_report_is_shuffled_and_sorted_once_after_materialization(
    spark, shared, plan_of
):
    inputs = (
        read_table(spark, shared.folder, table) for table in (BALANCES, WITHDRAWALS)
    )
    plan = plan_of(settlement_report(*inputs, ordered=True))
    assert (
        find_exchanges(plan) == ["Exchange"]
        and len(re.findall(r"^\(\d+\) Sort", plan, re.MULTILINE)) == 1
    )


@pytest.mark.parametrize(
    "job", [what_if.retry_failed_withdrawals, reports.withdrawal_report_double]
)
def test_spark_job_count_is_bounded_for_multi_block_hot_account(spark, shared, job):
    spark.sparkContext.setJobGroup(job.__name__, "counted")
    with hot_key_threshold(spark, 1500):
        job(spark, shared.folder).count()
    spark.sparkContext.setJobGroup("others", "not counted")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(job.__name__)) < 60
