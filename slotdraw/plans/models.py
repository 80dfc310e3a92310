"""Models of account behaviour: withdrawal failure risk, account segmentation and spending trends."""

from __future__ import annotations

import warnings
from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotdraw.functions.money import cents_to_total, sum_cents, widen_cents
from slotdraw.functions.utc import MICROS_PER_DAY
from slotdraw.operators.groups import (
    Groups,
    HotKeys,
    find_hot_accounts,
    running_count,
    running_min,
    running_sum,
)
from slotdraw.operators.settlement import TURN_ORDER
from slotdraw.plans.funding import sum_positive_funds
from slotdraw.plans.inputs import (
    load_deliveries,
    load_settlement,
    load_slots,
    load_withdrawals,
    deduplicate_deliveries,
)
from slotdraw.sources.outputs import OutputFolder
from slotdraw.sources.scratch import materialize, materialize_with_metrics
from slotdraw.sources.tables import create_local_df

RISK_FEATURES = [
    "size",
    "funding",
    "is_refund",
    "above_funds",
    "overruns",
    "overrun_size",
]
HOLDOUT_MODULUS = 5
SEGMENT_FEATURES = ["log_count", "log_mean", "log_capacity"]
NUM_SEGMENTS = 5
# K-means has converged when no centre moves by more than this many standard deviations.
SEGMENT_TOLERANCE = 1e-3
# Training stops with a warning if it has not converged within this many iterations.
MAX_ITERATIONS = 500
MIN_TREND_POINTS = 5


def _signed_log(value: str) -> str:
    return f"signum({value}) * log1p(abs({value}))"


def _with_risk_features(
    slots: DataFrame, withdrawals: DataFrame, hot: HotKeys, order: list[str]
) -> DataFrame:
    """Add ``turn`` and the risk features, using only amounts and opening funds to avoid label leakage."""

    def with_cumulative_demand(
        groups: Groups, df: DataFrame, opening_funds: DataFrame
    ) -> DataFrame:
        with_funds = groups.attach(df, opening_funds).fillna(0, ["funds"])
        affordable_amount = widen_cents("IF(amount <= funds, amount, 0)")
        return groups.scan(
            with_funds,
            order,
            turn=running_count(),
            demand=running_sum(affordable_amount),
        )

    feature_exprs = {
        "size": _signed_log("double(amount)"),
        "funding": _signed_log("funds"),
        "is_refund": "amount <= 0",
        "above_funds": "amount > funds",
        "overruns": "overrun > 0",
        "overrun_size": _signed_log("overrun / greatest(abs(amount), 1)"),
    }
    funds = sum_cents("balance").cast("double").alias("funds")
    demand = hot.apply(
        with_cumulative_demand,
        withdrawals,
        slots.filter("open").groupBy("account_id").agg(funds),
    )
    return demand.selectExpr("*", "double(demand) - funds AS overrun").selectExpr(
        *withdrawals.columns,
        "turn",
        *(f"float({feature_exprs[name]}) AS {name}" for name in RISK_FEATURES),
    )


def _to_feature_vector(features: Iterable[str]) -> Column:
    return array_to_vector(
        F.expr(f"CAST(array({', '.join(features)}) AS array<double>)")
    )


def _check_convergence(model_name: str, iterations: int) -> bool:
    if iterations >= MAX_ITERATIONS:
        warnings.warn(
            f"The fit of {model_name} has not converged in {iterations} iterations.",
            RuntimeWarning,
            stacklevel=3,
        )
    return iterations < MAX_ITERATIONS


def _fit_risk_model(
    labelled: DataFrame, sample_fraction: float
) -> LogisticRegressionModel:
    """Fit a logistic regression on ``sample_fraction`` of the rows, sampled by key hash."""
    sample = labelled.filter(
        F.xxhash64("account_id", "seq") / 2.0**64 + 0.5 <= sample_fraction
    )
    # Repartition and sort so that floating-point rounding during training does not depend on input order.
    sample = sample.repartition("account_id", "seq").sortWithinPartitions(
        "account_id", "seq"
    )
    regression = LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=MAX_ITERATIONS
    )
    return regression.fit(
        materialize(sample.select("label", *RISK_FEATURES)).withColumn(
            "features", _to_feature_vector(RISK_FEATURES)
        )
    )


def _log_odds_expr(model: LogisticRegressionModel) -> str:
    """Return the model's log-odds as a SQL expression, so scoring uses codegen and needs no feature vectors."""
    terms = (
        f"{name} * {weight!r}D"
        for name, weight in zip(RISK_FEATURES, model.coefficients.toArray().tolist())
    )
    return " + ".join([f"double('{model.intercept}')", *terms])


def _risk_expr(log_odds: str) -> str:
    return f"1 / (1 + exp(-({log_odds}))) AS risk"


def _compute_auc(labelled: DataFrame, log_odds: str) -> float:
    scored = labelled.selectExpr(f"{log_odds} AS score", "label")
    return BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        scored
    )


def failure_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    training_rows: int = 1_000_000,
) -> DataFrame:
    """Train a failure classifier on settlement outcomes and write each withdrawal's risk to ``scores``.

    Accounts whose id is divisible by 5 are held out. If the others have more than ``training_rows`` withdrawals,
    they are downsampled to about that many. The logistic regression is saved as ``model`` for ``score_failure_risk``;
    ``quality`` records its ROC AUC on the full holdout set and whether training converged. If there is no
    training data, no model is saved and every risk is 0.5.
    """
    settlement = load_settlement(spark, data_dir)
    labelled = settlement.outcomes("seq", *TURN_ORDER, "paid").selectExpr(
        "* EXCEPT (paid)",
        "double(NOT paid) AS label",
        f"account_id % {HOLDOUT_MODULUS} = 0 AS holdout",
    )
    dataset, counts = materialize_with_metrics(
        _with_risk_features(
            settlement.slots, settlement.hot.reusable(labelled), settlement.hot, ["seq"]
        ),
        holdout_rows=F.expr("count_if(holdout)"),
        holdout_failures=F.expr("count_if(holdout AND label = 1)"),
    )
    output = OutputFolder(spark, output_dir)
    log_odds = "0D"
    auc = None
    converged = None
    with output.commit() as commit:
        if counts["rows"] > counts["holdout_rows"]:
            model = _fit_risk_model(
                dataset.filter("NOT holdout"),
                training_rows / (counts["rows"] - counts["holdout_rows"]),
            )
            converged = _check_convergence(
                "the failure risk", model.summary.totalIterations
            )
            model.save(f"{commit.folder}/model")
            log_odds = _log_odds_expr(model)
        score_exprs = (
            "account_id",
            "seq",
            "withdraw_order",
            "label = 1 AS failed",
            "holdout",
            _risk_expr(log_odds),
        )
        commit.write("scores", dataset.selectExpr(*score_exprs))
        if 0 < counts["holdout_failures"] < counts["holdout_rows"]:
            auc = _compute_auc(dataset.filter("holdout"), log_odds)
        schema = "rows bigint, holdout_rows bigint, holdout_failures bigint, holdout_auc double, converged boolean"
        commit.write(
            "quality",
            create_local_df(
                spark, [{**counts, "holdout_auc": auc, "converged": converged}], schema
            ),
        )
    return output.latest("scores")


def score_failure_risk(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Score a batch without settling it, using the latest model that ``failure_risk_model`` saved in ``model_dir``."""
    model_path = OutputFolder(spark, model_dir).latest_location("model")
    if model_path is None:
        raise FileNotFoundError(f"No model has been stored in {model_dir}.")
    withdrawals = load_withdrawals(spark, data_dir)
    features = _with_risk_features(
        load_slots(spark, data_dir),
        withdrawals,
        find_hot_accounts(withdrawals),
        [*TURN_ORDER],
    )
    risk = _risk_expr(_log_odds_expr(LogisticRegressionModel.load(model_path)))
    return features.selectExpr("account_id", "turn AS seq", "withdraw_order", risk)


def _build_segment_features(slots: DataFrame, withdrawals: DataFrame) -> DataFrame:
    activity = withdrawals.filter("amount > 0").groupBy("account_id")
    activity = activity.agg(
        F.count("*").alias("withdrawals"), sum_cents("amount").alias("requested")
    )
    return activity.join(sum_positive_funds(slots), "account_id", "left").selectExpr(
        "account_id",
        "log1p(withdrawals) AS log_count",
        "log1p(double(requested) / withdrawals / 100) AS log_mean",
        "log1p(double(coalesce(capacity, 0)) / 100) AS log_capacity",
    )


def account_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster accounts into five segments by withdrawal activity, withdrawal size and funding.

    The ``segments`` table comes from k-means on standardised features. The ``centres`` table stores what is
    needed to assign new accounts: per segment and feature, the scaled ``centre`` and the ``mean`` and
    ``deviation`` used for scaling. A constant feature has deviation 0 and is ignored; if all features are
    constant, there is a single segment and no centres are written.
    """
    stat_exprs = {
        name: F.struct(F.avg(name), F.stddev_pop(name)) for name in SEGMENT_FEATURES
    }
    features = _build_segment_features(
        load_slots(spark, data_dir), load_withdrawals(spark, data_dir)
    )
    features, feature_stats = materialize_with_metrics(features, **stat_exprs)
    del feature_stats["rows"]
    output = OutputFolder(spark, output_dir)
    if not any(stddev for _, stddev in feature_stats.values()):
        return output.publish("segments", features.withColumn("segment", F.lit(0)))
    scaled_exprs = (
        f"({name} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for name, (mean, stddev) in feature_stats.items()
    )
    points = features.withColumn("features", _to_feature_vector(scaled_exprs))
    k_means = KMeans(
        k=NUM_SEGMENTS,
        predictionCol="segment",
        seed=1,
        maxIter=MAX_ITERATIONS,
        tol=SEGMENT_TOLERANCE,
    )
    model = k_means.fit(points)
    _check_convergence("the segments", model.summary.numIter)
    centres = [
        {
            "segment": segment,
            "feature": name,
            "centre": value,
            "mean": mean,
            "deviation": stddev,
        }
        for segment, centre in enumerate(model.clusterCenters())
        for value, (name, (mean, stddev)) in zip(centre.tolist(), feature_stats.items())
    ]
    schema = "segment int, feature string, centre double, mean double, deviation double"
    segments = model.transform(points).drop("features")
    return output.publish(
        "segments", segments, centres=create_local_df(spark, centres, schema)
    )


def depletion_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each account's cumulative requested amount and forecast how many days its funds last."""
    elapsed_days = f"(micros - first_micros) / {MICROS_PER_DAY}"

    def fit_trends(groups: Groups, points: DataFrame) -> DataFrame:
        running_aggs = {
            "first_micros": running_min(F.col("micros")),
            "spent": running_sum(widen_cents("amount")),
        }
        cumulative = groups.scan(points, ["micros", "withdraw_order"], **running_aggs)
        return cumulative.groupBy("account_id").agg(
            F.expr("count(*) AS points"),
            F.expr(f"max({elapsed_days}) AS days"),
            F.expr(f"regr_slope(double(spent) / 100, {elapsed_days}) AS daily_spend"),
        )

    deliveries = load_deliveries(spark, data_dir)
    points = deduplicate_deliveries(deliveries).filter(
        "amount > 0 AND requested_at IS NOT NULL"
    )
    points = points.select(
        "account_id", *TURN_ORDER, F.unix_micros("requested_at").alias("micros")
    )
    hot_keys = find_hot_accounts(deliveries)
    trends = hot_keys.apply(fit_trends, hot_keys.reusable(points)).filter(
        f"points >= {MIN_TREND_POINTS} AND days >= 1"
    )
    with_funds = trends.join(
        sum_positive_funds(load_slots(spark, data_dir)), "account_id", "left"
    )
    return with_funds.withColumn(
        "capacity", cents_to_total("coalesce(capacity, 0)")
    ).selectExpr(
        "account_id",
        "points",
        "capacity",
        "daily_spend",
        "try_divide(double(capacity), daily_spend) AS runway_days",
    )
