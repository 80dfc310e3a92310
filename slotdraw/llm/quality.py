"""Quality scoring with kernel ridge regression on random Fourier features and isotonic calibration.

Random cosine features of the standardised statistics approximate a Gaussian kernel (Rahimi and Recht, 2007). Each
partition sums the normal equations of its labelled rows, so all labels are used and only a few small matrices are
collected to the driver. Isotonic regression on out-of-fold scores calibrates the ridge scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotdraw.llm.text_statistics import STATISTICS
from slotdraw.sources.scratch import materialize
from slotdraw.sources.tables import RecordType

_FOLDS = 4
# Bin width for calibration. Ridge scores target 0 and 1, and are clipped to [-1, 2] before binning.
_SCORE_STEP = 0.002


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose inner products approximate a Gaussian kernel, plus a trailing intercept column."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, bandwidths: np.ndarray, size: int, seed: int = 0) -> FourierFeatures:
        """Sample ``size`` random features for a Gaussian kernel with one bandwidth per statistic."""
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(size=(len(bandwidths), size)) / bandwidths[:, None]
        return cls(frequencies, rng.uniform(0, 2 * np.pi, size))

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        values = (
            statistics.flatten()
            .to_numpy()
            .reshape(len(statistics), len(self.frequencies))
        )
        cosines = np.sqrt(2 / len(self.phases)) * np.cos(
            values @ self.frequencies + self.phases
        )
        return np.column_stack([cosines, np.ones(len(cosines))])


def _build_normal_equations(
    labelled_df: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return the augmented Gram matrix ``[X^T X | X^T y]`` of features ``X`` and labels ``y`` for each fold."""
    n_features = len(features.phases) + 1
    row_type = RecordType("row int, sums array<double>")

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_FOLDS, n_features, n_features + 1))
        for batch in batches:
            augmented = np.column_stack(
                [features(batch["statistics"]), batch["label"].to_numpy()]
            )
            for fold in range(_FOLDS):
                fold_rows = augmented[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        if sums.any():
            yield row_type.batch(
                np.arange(_FOLDS * n_features),
                pa.FixedSizeListArray.from_arrays(sums.ravel(), n_features + 1),
            )

    partial_sums = labelled_df.mapInArrow(sum_partition, row_type.schema)
    total = np.zeros((_FOLDS * n_features, n_features + 1))
    for row_index, sums in (
        partial_sums.groupBy("row")
        .agg(Summarizer.sum(array_to_vector(F.col("sums"))))
        .collect()
    ):
        total[row_index] = sums.toArray()
    return total.reshape(_FOLDS, n_features, n_features + 1)


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def fit_isotonic(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm on ascending scores. Return each pool's mean score and positive rate."""
    pools = []
    for pool in np.column_stack([scores * counts, positives, counts]):
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, positives, counts = np.array(pools).T
    return score_sums / counts, positives / counts


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights on Fourier features, with a piecewise linear calibration curve from score to probability."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        label_col: str = "quality",
        size: int = 256,
        bandwidth: float = 8.0,
        penalty: float = 0.05,
    ) -> QualityModel:
        """Fit a model with ``size`` random features on ``statistics`` (see ``with_statistics``) and a 0/1 label.

        The kernel is ``bandwidth`` standard deviations wide along each statistic, because rare types of low-quality
        text are that far from the mean. Standard deviations are computed over all rows; rows with a null or
        non-binary label are otherwise ignored. Rows are not deduplicated. With no labelled rows, every score is 0.5.
        """
        fold = F.pmod(F.xxhash64("statistics"), F.lit(_FOLDS)).alias("fold")
        stats_df = materialize(
            docs.select(
                "statistics", F.col(label_col).cast("double").alias("label"), fold
            )
        )
        stddevs = stats_df.select(
            *(
                F.stddev_pop(F.col("statistics")[index])
                for index in range(len(STATISTICS))
            )
        ).first()
        # Round so that features don't depend on summation order. The floor avoids a zero bandwidth for constant statistics.
        stddevs = np.array([max(round(stddev or 0, 6), 0.02) for stddev in stddevs])
        features = FourierFeatures.draw(bandwidth * stddevs, size)

        labelled_df = stats_df.filter("label IN (0, 1)")
        fold_equations = _build_normal_equations(labelled_df, features)
        total_equations = fold_equations.sum(axis=0)
        out_of_fold_weights = np.array(
            [
                _solve_ridge(total_equations - held_out, penalty)
                for held_out in fold_equations
            ]
        )

        @F.arrow_udf("double")
        def score_out_of_fold(statistics: pa.Array, folds: pa.Array) -> pa.Array:
            scores = (features(statistics) * out_of_fold_weights[folds.to_numpy()]).sum(
                axis=1
            )
            return pa.array(np.rint(np.clip(scores, -1, 2) / _SCORE_STEP) * _SCORE_STEP)

        scored_df = labelled_df.select(
            score_out_of_fold("statistics", "fold").alias("score"), "label"
        )
        score_bins = sorted(
            scored_df.groupBy("score").agg(F.sum("label"), F.count("*")).collect()
        ) or [(0, 1, 2)]
        return cls(
            features,
            _solve_ridge(total_equations, penalty),
            *fit_isotonic(*np.array(score_bins, float).T),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1 given ``statistics``, in one pass without a shuffle.

        Null and empty texts are scored like any other, and identical texts get identical scores. All rows are
        preserved, including duplicates. An existing ``score`` column is overwritten; other columns are unchanged.
        """
        features = self.features
        weights = self.weights
        calibration = (self.ridge_scores, self.probabilities)

        @F.arrow_udf("double")
        def predict_probability(statistics: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(features(statistics) @ weights, *calibration).round(6)
            )

        return docs.withColumn("score", predict_probability("statistics"))
