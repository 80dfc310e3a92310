"""Test block-max top-k search against brute-force scoring of every pair."""

import math

import numpy as np
import pytest

from slotdraw.llm import queries, top_k_search
from slotdraw.llm.top_k_search import BlockIndex, quantize, search_top_k
from slotdraw.sources.tables import create_local_df
from tests.llm.corpus import by_sql, with_extra_columns
from tests.support import assert_same_rows, assert_same_table


def make_quantized_vectors(spark, rows):
    return quantize(
        with_extra_columns(
            create_local_df(spark, rows, "vec_id bigint, embedding array<double>"),
            "terms",
            "id",
        )
    )


def reference_top_k(rows, is_query, k):
    quantized = {
        vec_id: [math.floor(64 * x) for x in vector] for vec_id, vector in rows
    }
    for query_id in filter(is_query, quantized):
        scores = [
            (
                -sum(a * b for a, b in zip(quantized[query_id], quantized[other_id])),
                other_id,
            )
            for other_id in quantized.keys() - {query_id}
        ]
        yield from (
            (query_id, rank, other_id, -score)
            for rank, (score, other_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize("k, block_rows", [(5, 3), (20, 32)])
def test_matches_reference_across_tiles_with_tied_scores(
    spark, monkeypatch, k, block_rows
):
    monkeypatch.setattr(top_k_search, "_MAX_TILE_ROWS", 70)
    monkeypatch.setattr(top_k_search, "_SCORES_AT_ONCE", 1000)
    embeddings = np.random.default_rng(k).integers(-2, 3, size=(300, 4)) / 50
    embeddings[::3] = embeddings[0]
    rows = list(enumerate(embeddings.tolist(), -20))
    vectors_df = make_quantized_vectors(spark, rows)
    actual = search_top_k(
        vectors_df.filter("vec_id % 2 = 0"), vectors_df, k, block_rows
    )
    assert_same_rows(actual, reference_top_k(rows, lambda vec_id: vec_id % 2 == 0, k))


def test_prunes_blocks_with_upper_bound_below_kth_score():
    rng = np.random.default_rng(0)
    candidates = np.repeat(30 * np.eye(50), 64, axis=0) + rng.integers(
        -1, 2, size=(3200, 50)
    )
    index = BlockIndex(np.arange(3200), candidates, 16)
    query_ids = np.arange(0, 3200, 100)
    _, _, scores = index.search(query_ids, candidates[query_ids], 10)
    all_scores = candidates[query_ids] @ candidates.T
    all_scores[np.arange(len(query_ids)), query_ids] = -np.inf
    assert (scores == -np.sort(-all_scores)[:, :10].ravel()).all()
    assert index.blocks_scored < 0.05 * len(query_ids) * 200


def test_handles_edge_case_invalid_and_duplicate_vectors(spark):
    valid_rows = [
        (0, [0.5, -0.3]),
        (1, [0.5, -0.3]),
        (2, [1.0]),
        (3, []),
        (4, [3e7 + 1 / 64, 1.0]),
        (5, [3e7 + 3 / 64]),
    ]
    invalid_rows = [
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan, 1.0]),
        (9, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = make_quantized_vectors(
        spark, [*valid_rows, *invalid_rows, valid_rows[0], (1, [9.0, 9.0])]
    )
    assert_same_rows(
        search_top_k(vectors_df, vectors_df),
        reference_top_k(valid_rows, lambda _: True, 20),
    )


def test_returns_no_rows_without_queries_or_candidates(spark):
    empty_df = make_quantized_vectors(spark, [])
    single_df = make_quantized_vectors(spark, [(1, [1.0])])
    assert all(
        search_top_k(*inputs).collect() == []
        for inputs in [
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        ]
    )


def test_nearest_vectors_match_sql_on_shared_embeddings(spark, shared):
    expected = by_sql(queries.NEAREST_VECTORS_SQL, shared.folder, "embeddings")
    assert_same_table(queries.nearest_vectors(spark, shared.folder), expected)
