"""Evaluate models on holdout data or against an equivalent NumPy fit."""

from datetime import timedelta
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest

from slotdraw import OutputFolder
from slotdraw.plans import models
from tests import by_hand
from tests.datasets import build_dataset
from tests.support import assert_same_rows, parametrize_datasets


def sum_positive_funds(account):
    return sum(slot.start for slot in account.slots if slot.was_open and slot.start > 0)


def compute_auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_risk_model_has_high_holdout_auc_and_saved_model_reproduces_scores(
    spark, shared, tmp_path
):
    scored_df = models.failure_risk_model(spark, shared.folder, tmp_path)
    holdout_pdf = scored_df.where("holdout").toPandas()
    auc = compute_auc(holdout_pdf.risk, holdout_pdf.failed)
    assert auc > 0.95
    metrics = OutputFolder(spark, tmp_path).latest("quality").first()
    assert metrics.converged and metrics.holdout_auc == pytest.approx(auc)
    assert_same_rows(
        models.score_failure_risk(spark, shared.folder, tmp_path),
        scored_df.drop("failed", "holdout"),
    )


@parametrize_datasets("odd", "hot", "empty")
def test_every_withdrawal_has_label_and_risk_score(spark, data):
    withdrawals = by_hand.build_withdrawals(data.rows("withdrawals"))
    by_hand.settle(by_hand.build_slots(data.rows("balances")), withdrawals)
    scored_df = (
        models.failure_risk_model(spark, data.folder)
        .where("risk BETWEEN 0 AND 1")
        .drop("risk")
    )
    assert_same_rows(
        scored_df,
        [
            (w.account, w.seq, w.order, not w.paid, w.account % 5 == 0)
            for w in withdrawals
        ],
    )


@pytest.mark.parametrize("balance, risk", [(100.0, 0), (1.0, 1)])
def test_risk_model_handles_single_class_training_data(spark, tmp_path, balance, risk):
    data = build_dataset(
        tmp_path,
        balances=[(1, 1, balance, None)],
        withdrawals=[(1, 1, 5.0), (1, 2, 7.0)],
    )
    assert [
        row.risk for row in models.failure_risk_model(spark, data.folder).collect()
    ] == [risk, risk]


@parametrize_datasets("shared", "odd")
def test_segments_are_compact_and_centroids_are_saved(spark, data, tmp_path):
    inputs = by_hand.build_slots(data.rows("balances")), by_hand.build_withdrawals(
        data.rows("withdrawals")
    )
    expected = {}
    for account_id, account in by_hand.build_accounts(*inputs).items():
        if amounts := [w.amount for w in account.withdrawals if w.amount > 0]:
            expected[account_id] = [
                len(amounts),
                float(sum(amounts) / len(amounts)),
                float(sum_positive_funds(account)),
            ]
    actual_pdf = (
        models.account_segments(spark, data.folder, tmp_path)
        .toPandas()
        .sort_values(["log_capacity", "account_id"])
    )
    features = actual_pdf[models.SEGMENT_FEATURES]
    assert sorted(actual_pdf.account_id) == sorted(expected)
    np.testing.assert_allclose(
        features,
        np.log1p([expected[account] for account in actual_pdf.account_id]),
        rtol=1e-12,
    )

    def compute_inertia(labels):
        return (
            ((scaled - scaled.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    scaled = (features - features.mean()) / features.std()
    centroids = scaled.groupby(actual_pdf.segment).mean()
    nearest = np.linalg.norm(
        scaled.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and (nearest == actual_pdf.segment).mean() >= 0.95
    )
    assert compute_inertia(actual_pdf.segment) <= compute_inertia(
        pd.qcut(np.arange(len(actual_pdf)), 5, labels=False)
    )
    saved_pdf = (
        OutputFolder(spark, tmp_path)
        .latest("centres")
        .toPandas()
        .pivot(index="segment", columns="feature")
    )
    np.testing.assert_allclose(
        saved_pdf["mean"].iloc[0][features.columns], features.mean()
    )
    np.testing.assert_allclose(
        saved_pdf["deviation"].iloc[0][features.columns], features.std(ddof=0)
    )
    np.testing.assert_allclose(
        saved_pdf["centre"][features.columns], centroids, atol=0.05
    )


@pytest.mark.parametrize("accounts", [0, 1, 3])
def test_segmentation_handles_too_few_or_identical_accounts(spark, tmp_path, accounts):
    data = build_dataset(
        tmp_path,
        balances=[],
        withdrawals=[(account, 1, 5.0) for account in range(accounts)],
    )
    assert [
        row.segment for row in models.account_segments(spark, data.folder).collect()
    ] == [0] * accounts


@parametrize_datasets("shared", "odd", "hot", "empty")
def test_depletion_forecast_matches_least_squares_fit(spark, data):
    requests = by_hand.first_deliveries(
        by_hand.build_withdrawals(data.rows("withdrawal_feed"))
    )
    observations = [
        request
        for request in requests
        if request.amount > 0 and request.row["requested_at"]
    ]
    slots = by_hand.build_slots(data.rows("balances"))
    expected = {}
    for account_id, account in by_hand.build_accounts(
        slots, observations, lambda w: (w.row["requested_at"], w.order)
    ).items():
        timestamps = [w.row["requested_at"] for w in account.withdrawals]
        days = [
            (timestamp - timestamps[0]) / timedelta(days=1) for timestamp in timestamps
        ]
        if len(days) >= 5 and days[-1] >= 1:
            slope = np.polyfit(
                days,
                [float(y) for y in accumulate(w.amount for w in account.withdrawals)],
                1,
            )[0]
            funds = sum_positive_funds(account)
            expected[account_id] = (
                len(days),
                funds,
                pytest.approx(slope),
                pytest.approx(float(funds) / slope),
            )
    assert {
        row[0]: row[1:]
        for row in models.depletion_forecast(spark, data.folder).collect()
    } == expected


def test_sampled_fit_reports_non_convergence_at_iteration_limit(
    spark, odd, tmp_path, monkeypatch
):
    monkeypatch.setattr(models, "MAX_ITERATIONS", 2)
    with pytest.warns(RuntimeWarning, match="has not converged"):
        models.failure_risk_model(spark, odd.folder, tmp_path, training_rows=200)
    assert OutputFolder(spark, tmp_path).latest("quality").first().converged is False
