"""Test the quality model against an equivalent non-distributed fit, and on held-out rows."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from slotdraw.llm import queries
from slotdraw.llm.quality import FourierFeatures, QualityModel, fit_isotonic
from slotdraw.llm.text_statistics import STATISTICS, with_statistics
from slotdraw.sources.tables import create_local_df
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    generate_text,
    with_extra_columns,
)


def example(seed):
    """Return a (text, label) pair: prose for even seeds, one of three kinds of corrupted text for odd seeds."""
    words = generate_text(seed, 30 + seed % 90).split()
    corrupted_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:2] * 30),
    ]
    return (corrupted_texts[seed % 3], 0) if seed % 2 else (" ".join(words) + ".", 1)


def compute_statistics(spark, rows):
    return with_statistics(
        with_extra_columns(
            create_local_df(spark, rows, "text string, quality int"), "label", "fold"
        )
    )


def test_statistics_match_hand_computed_values(spark):
    texts = ["Été 42 go go.\nwe ran far far we ran far #", None, ""]
    result = [
        row.statistics
        for row in with_statistics(make_documents(spark, enumerate(texts))).collect()
    ]
    char_ratios = np.array([25, 1, 2, 10, 1, 1, 0, 1]) / 41
    word_ratios = np.array([11, 2, 4, 1, 1]) / 12
    assert result[0] == pytest.approx(
        [*np.log1p([12, 41 / 12, 6]), *np.sqrt(char_ratios), *np.sqrt(word_ratios)]
    )
    assert result[1] == result[2] == [0] * len(STATISTICS)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(6, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(bandwidths, 20_000)(pa.array(points.tolist()))[
        :, :-1
    ]
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    np.testing.assert_allclose(features @ features.T, kernel, atol=0.03)


def test_isotonic_regression_pools_adjacent_violators():
    scores, probabilities = fit_isotonic(
        np.arange(5.0), np.array([0, 3, 1, 0, 2]), np.array([2, 4, 2, 2, 2])
    )
    assert (scores.tolist(), probabilities.tolist()) == ([0, 1.75, 4], [0, 0.5, 1])


def test_distributed_ridge_fit_matches_local_fit_and_generalizes(spark):
    rows = [
        *map(example, range(200)),
        example(0),
        (None, 0),
        ("", 0),
        (generate_text(0, 9), None),
        (generate_text(1, 9), 7),
    ]
    train_df = compute_statistics(spark, rows).repartition(5)
    model = QualityModel.fit(train_df)
    table = train_df.filter("quality < 2").toArrow().combine_chunks()
    features = model.features(table["statistics"].chunk(0))
    gram = features.T @ features + 0.05 * np.eye(257)
    np.testing.assert_allclose(
        model.weights,
        np.linalg.solve(gram, features.T @ table["quality"].to_numpy()),
        atol=1e-8,
    )
    held_out = model.score(
        compute_statistics(spark, map(example, range(200, 300)))
    ).collect()
    assert np.mean([abs(row.score - row.quality) for row in held_out]) < 0.05

    edge_cases = model.score(
        with_statistics(
            with_extra_columns(
                make_documents(spark, edge_case_rows()), "score", "statistics"
            )
        )
    ).collect()
    assert [(row.doc_id, row.text) for row in edge_cases] == edge_case_rows() and all(
        0 <= row.score <= 1 for row in edge_cases
    )
    assert (
        edge_cases[0].score == edge_cases[1].score < 0.3
        and edge_cases[8].score == edge_cases[9].score
    )


@pytest.mark.parametrize(
    "rows, score",
    [([], 0.5), ([("word", None)], 0.5), ([("word", 1), ("other", 1)], 1)],
)
def test_fit_with_no_labels_or_single_class(spark, rows, score):
    scored_df = QualityModel.fit(compute_statistics(spark, rows)).score(
        compute_statistics(spark, rows)
    )
    assert [row.score for row in scored_df.collect()] == [score] * len(rows)


def test_scores_shared_documents_accurately_without_label_leakage(
    spark, shared, tmp_path
):
    labels = shared.rows("labels")
    held_out_labels = {
        row["doc_id"]: row["quality"]
        for row in labels
        if zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
    }
    flipped_labels = [
        row | {"quality": row["quality"] ^ (row["doc_id"] in held_out_labels)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(shared.rows("documents")), tmp_path / "documents.parquet"
    )
    baseline, flipped = (
        sorted(queries.quality_scores(spark, data_dir).collect())
        for data_dir in (shared.folder, tmp_path)
    )
    assert [row.score for row in baseline] == pytest.approx(
        [row.score for row in flipped], abs=1e-5
    )
    assert all(row.held_out for row in baseline if row.doc_id in held_out_labels)
    assert (
        np.mean(
            [
                row.predicted == held_out_labels[row.doc_id]
                for row in baseline
                if row.doc_id in held_out_labels
            ]
        )
        > 0.95
    )
