"""Exact top-k inner product search with block-max pruning.

Candidates are hash-partitioned into shards and queries into batches, and each task searches one shard for one batch.
Within a shard, candidates are grouped into blocks of consecutive ids that store the maximum and minimum of each
term. A query scans blocks in descending order of their score upper bound and stops when the bound falls below its
k-th best score (Mallia et al., "Faster Learned Sparse Retrieval with Block-Max Pruning", 2024).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotdraw.llm.arrays import ranges
from slotdraw.sources.scratch import materialize
from slotdraw.sources.tables import RecordType

# Rows per shard or batch: large enough to amortize task overhead, small enough to fit in task memory.
_MIN_TILE_ROWS, _MAX_TILE_ROWS = 1024, 32_768
# Each task processes queries in chunks that produce about this many scores.
_SCORES_AT_ONCE = 4_000_000


class BlockIndex:
    """A shard's vectors sorted by id, with a forward index and per-term min/max values for each block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int):
        order = np.argsort(ids)
        starts = np.arange(0, len(ids), block_rows)
        self.ids = ids[order]
        self.blocks_scored = 0
        self._block_rows = block_rows
        self._forward = np.split(vectors[order], starts[1:])
        self._highs, self._lows = (
            ufunc.reduceat(vectors[order], starts) for ufunc in (np.maximum, np.minimum)
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, candidate ids and scores for each query's top ``k`` hits, excluding self-matches.

        Queries advance in lockstep by an increasing number of blocks, so a block is scored for many queries at once.
        """
        upper_bounds = (
            np.maximum(queries, 0) @ self._highs.T
            + np.minimum(queries, 0) @ self._lows.T
        )
        block_order = np.argsort(-upper_bounds, axis=1)
        query_rows = np.arange(len(queries))[:, None]
        block_scores = np.full(
            (*upper_bounds.shape, self._block_rows), -np.inf, queries.dtype
        )
        scores = block_scores.reshape(len(queries), -1)
        self_matches = np.intersect1d(
            query_ids, self.ids, assume_unique=True, return_indices=True
        )[1:]
        top_k = np.full((len(queries), k), -np.inf, queries.dtype)
        start, step = 0, k // self._block_rows + 1
        while True:
            blocks = block_order[:, start : start + step]
            active_mask = np.zeros(upper_bounds.shape[::-1], bool)
            active_mask[blocks, query_rows] = (
                upper_bounds[query_rows, blocks] >= top_k[:, :1]
            )
            if not active_mask.any():
                break
            for block in np.flatnonzero(active_mask.any(axis=1)):
                active_queries = np.flatnonzero(active_mask[block])
                vectors = self._forward[block]
                block_scores[active_queries, block, : len(vectors)] = (
                    queries[active_queries] @ vectors.T
                )
            self.blocks_scored += active_mask.sum()
            scores[self_matches] = -np.inf
            top_k = np.partition(
                np.hstack(
                    [top_k, block_scores[query_rows, blocks].reshape(len(queries), -1)]
                ),
                -k,
            )[:, -k:]
            start, step = start + step, 4 * step

        query_idx, vec_idx = np.nonzero(
            scores >= np.maximum(top_k[:, :1], np.finfo(scores.dtype).min)
        )
        top_k_idx = np.lexsort((-scores[query_idx, vec_idx], query_idx))[
            ranges(0, np.bincount(query_idx)) < k
        ]
        query_idx = query_idx[top_k_idx]
        vec_idx = vec_idx[top_k_idx]
        return (
            query_ids[query_idx],
            self.ids[vec_idx],
            np.clip(scores[query_idx, vec_idx], -(2**63), 2**63 - 1).astype(np.int64),
        )


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's ``terms`` to a matrix zero-padded to a common width, in a dtype that keeps products exact."""
    sizes = [pc.list_value_length(table["terms"]).to_numpy() for table in tables]
    terms = [pc.list_flatten(table["terms"]).to_numpy() for table in tables]
    width = max(size.max() for size in sizes)
    score_bound = width * math.prod(
        np.abs(values, dtype=float).max(initial=1) for values in terms
    )
    matrices = [
        np.zeros(
            (len(size), width), np.float64 if score_bound < 2**52 else np.longdouble
        )
        for size in sizes
    ]
    for matrix, size, values in zip(matrices, sizes, terms):
        matrix[np.arange(width) < size[:, None]] = values
    return matrices


def quantize(vectors_df: DataFrame, scale: int = 64) -> DataFrame:
    """Materialize ``vec_id`` and ``terms``, quantizing each ``embedding`` component x to the integer floor(scale * x).

    Rows with a null id or vector, or a null or non-finite component, are dropped. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. Other columns are ignored.
    """
    is_finite = "forall(embedding, x -> abs(double(x)) < double('Infinity'))"
    terms = F.expr(f"transform(embedding, x -> floor({scale} * double(x)))")
    valid_df = vectors_df.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND {is_finite}"
    )
    return materialize(valid_df.groupBy("vec_id").agg(F.min(terms).alias("terms")))


def search_top_k(
    queries_df: DataFrame, candidates_df: DataFrame, k: int = 20, block_rows: int = 32
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs must come from ``quantize``. Candidates with the query's own id are excluded, ties are broken by the
    smaller id, and all candidates are returned if there are fewer than ``k``. Shorter vectors are zero-padded,
    and scores are clamped to the int64 range. If either input is empty, the result is empty.
    """
    query_count = queries_df.count()
    candidate_count = candidates_df.count()
    # Use square tiles, about one per task, to minimize the number of shuffled rows.
    num_tasks = int(queries_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_rows = min(
        max(math.isqrt(query_count * candidate_count // num_tasks), _MIN_TILE_ROWS),
        _MAX_TILE_ROWS,
    )
    num_batches = query_count // tile_rows + 1
    num_shards = candidate_count // tile_rows + 1
    hit_type = RecordType("query_id bigint, vec_id bigint, score bigint")

    def group_by_tile(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ):
        partition_expr = f"int(pmod(xxhash64(vec_id div {block_rows}), {num_partitions})) AS {partition_col}"
        replica_expr = f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}"
        return df.selectExpr(
            partition_expr, replica_expr, "vec_id AS id", "terms AS terms"
        ).groupBy("batch", "shard")

    def search_tile(batch: pa.Table, shard: pa.Table) -> pa.Table:
        if not batch or not shard:
            return hit_type.table([])
        queries, candidates = _to_padded_matrices(batch, shard)
        index = BlockIndex(shard["id"].to_numpy(), candidates, block_rows)
        ids = batch["id"].to_numpy()
        chunks = np.array_split(
            np.arange(len(ids)), len(ids) * len(shard) // _SCORES_AT_ONCE + 1
        )
        return pa.Table.from_batches(
            [
                hit_type.batch(*index.search(ids[chunk], queries[chunk], k))
                for chunk in chunks
            ]
        )

    grouped_queries = group_by_tile(
        queries_df, "batch", num_batches, "shard", num_shards
    )
    tiles = grouped_queries.cogroup(
        group_by_tile(candidates_df, "shard", num_shards, "batch", num_batches)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    hits_df = tiles.applyInArrow(search_tile, hit_type.schema).select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return hits_df.filter(F.col("rank") <= k)
