"""SimHash near-duplicate detection using an inverted index on fingerprint bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their eight bytes. The search therefore indexes
fingerprints by byte position and value, counts the matching bytes of each pair in a posting list, keeps the
candidates that reach this minimum, and verifies their Hamming distance.

A single-byte posting list holds 1/256 of all fingerprints, far too many to compare pairwise, so lists are intersected
first. This loses no matches, because a candidate pair has its n-th matching byte within the first d + n positions.
Two-byte posting lists are shuffled, and tasks keep intersecting them while they are long. Duplicate fingerprints are
indexed once, and each task emits only the edges needed to span the components it found.

Intersection cannot split a dense cluster of near duplicates. However, fingerprints in the same component need no
direct edge, and most of a cluster is connected quickly. Only the remaining members are then compared with the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from slotdraw.llm.arrays import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    ranges,
    find_run_offsets,
)
from slotdraw.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    find_spanning_edges,
    rebatch_by_key,
)
from slotdraw.llm.texts import (
    DOC_KEY,
    Words,
    select_with_doc_key,
    with_computed_columns,
)
from slotdraw.operators.joins import lookup_join
from slotdraw.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_for_lookup,
    materialize_with_metrics,
)
from slotdraw.sources.tables import RecordType

HASH_SEED = 42
_POSITIONS = 8
_SHUFFLED_BYTES = 2
# Up to this posting list length, pairwise comparison is cheaper than further intersection.
_SHORT_LIST = 16
# A posting list that exceeds this length after all intersections is treated as a dense cluster.
_LARGE_LIST_THRESHOLD = 128
# Approximate number of pairs compared in a dense cluster before newly connected members are pruned.
_PAIRS_PER_STEP = 32_768
_SHINGLES_AT_ONCE = 100_000
_POSTINGS_AT_ONCE = 100_000
_PAIRS_AT_ONCE = 1_000_000


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a SimHash ``fingerprint``: the bits set in more than half of the XXH64 shingle hashes of ``text``.

    ASCII letters are lowercased and words are split on ASCII whitespace. Every occurrence of a shingle counts. A text
    shorter than ``shingle_words`` is a single shingle, and one that is null or has no words gets fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        words = Words(pc.ascii_lower(texts))
        shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        starts = ranges(words.bounds[:-1], shingle_counts)
        text_idx = offsets_to_parent_indices(sizes_to_offsets(shingle_counts))
        votes = np.zeros((len(texts), 64), np.int64)
        ends = np.minimum(starts + shingle_words, words.bounds[text_idx + 1])
        for chunk_start in range(0, len(text_idx), _SHINGLES_AT_ONCE):
            chunk = slice(chunk_start, chunk_start + _SHINGLES_AT_ONCE)
            hashes = map(
                xxh64_intdigest,
                words.passages(starts[chunk], ends[chunk]),
                repeat(HASH_SEED),
            )
            bits = np.unpackbits(np.fromiter(hashes, "<u8").view(np.uint8)).reshape(
                -1, 64
            )
            for run_start, run_end in pairwise(
                find_run_offsets(text_idx[chunk]).tolist()
            ):
                votes[text_idx[chunk_start + run_start]] += bits[run_start:run_end].sum(
                    axis=0, dtype=np.int32
                )
        return [np.packbits(2 * votes > shingle_counts[:, None]).view("<i8")]

    return with_computed_columns(
        docs, compute_fingerprints, "fingerprint bigint", "text"
    )


def _build_postings(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Explode each row into one posting per two-byte key (``list``), with the ``position`` of the second byte."""

    def byte_expr(position: int) -> str:
        return f"shiftright(fingerprint, {8 * position}) & 255"

    posting_exprs = (
        f"struct(xxhash64({first}, {second}, {byte_expr(first)}, {byte_expr(second)}) AS list, {second} AS position)"
        for first, second in combinations(
            range(max_distance + _SHUFFLED_BYTES), _SHUFFLED_BYTES
        )
    )
    return fingerprints.selectExpr("*", f"inline(array({', '.join(posting_exprs)}))")


def _assign_block(block_count_col: str) -> Column:
    """Hash a posting to a block, salting by list so a fingerprint is compared with different neighbours in each."""
    return F.pmod(F.xxhash64("list", "fingerprint"), block_count_col)


def _build_block_pairs(postings: DataFrame, block_size: int) -> DataFrame:
    """Split long posting lists into block pairs for cross-block comparison, skipping pairs within the core.

    The core is a list's largest group with the same ``root``. It is replicated once per non-core (stray) block.
    """
    component_sizes = postings.groupBy("list", "root").count()
    list_stats = component_sizes.groupBy("list").agg(
        F.expr("sum(count) AS members"), F.expr("max(struct(count, root)) AS core")
    )
    multi_component_lists = list_stats.filter("members > core.count").selectExpr(
        "list",
        "core.root AS core",
        f"ceil(core.count / {block_size}) AS core_blocks",
        f"ceil((members - core.count) / {block_size}) AS stray_blocks",
    )
    core_block = F.when(
        F.col("root") == F.col("core"),
        F.col("stray_blocks") + _assign_block("core_blocks"),
    )
    other_blocks_expr = "array_remove(sequence(0, stray_blocks + IF(root = core, 0, core_blocks) - 1), own)"
    return (
        lookup_join(postings, materialize_for_lookup(multi_component_lists), ["list"])
        .withColumn("own", core_block.otherwise(_assign_block("stray_blocks")))
        .withColumn("other", F.explode(F.expr(other_blocks_expr)))
        .withColumn(
            "list", F.expr("xxhash64(list, least(own, other), greatest(own, other))")
        )
    )


def _near(differences: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the indices of the XORed pairs that pass the matching-byte filter and the Hamming distance check."""
    shared_bytes = np.bitwise_count((differences.view(np.uint8) == 0).view(np.uint64))
    candidates = np.flatnonzero(shared_bytes >= _POSITIONS - max_distance)
    return candidates[
        np.bitwise_count(differences[candidates].view(np.uint64)) <= max_distance
    ]


def _find_large_list_edges(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Build a spanning forest of one posting list, comparing the search frontier only with unvisited members.

    Start nearest the centroid, which matches the most members. Then expand the outermost, which extend the search most.
    """
    centroid = np.packbits(
        np.unpackbits(fingerprints.view(np.uint8)).reshape(-1, 64).mean(axis=0) > 0.5
    ).view(np.uint64)
    fingerprints = fingerprints[
        np.argsort(np.bitwise_count(fingerprints.view(np.uint64) ^ centroid))
    ]
    frontier = fingerprints[:1]
    unvisited = fingerprints[1:]
    edges = [np.empty((2, 0), np.int64)]
    while len(unvisited):
        batch_size = _PAIRS_PER_STEP // len(unvisited) + 1
        frontier, probes = frontier[:-batch_size], frontier[-batch_size:]
        if len(matches := _near((probes[:, None] ^ unvisited).ravel(), max_distance)):
            matched_idx, first_match = np.unique(
                matches % len(unvisited), return_index=True
            )
            edges.append(
                np.stack(
                    [
                        unvisited[matched_idx],
                        probes[matches[first_match] // len(unvisited)],
                    ]
                )
            )
            frontier = np.concatenate([frontier, unvisited[matched_idx]])
            unvisited = np.delete(unvisited, matched_idx)
        if not len(frontier):
            frontier, unvisited = unvisited[:1], unvisited[1:]
    return np.hstack(edges)


def _find_list_edges(
    list_keys: np.ndarray,
    positions: np.ndarray,
    fingerprints: np.ndarray,
    shared_bytes: int,
    max_distance: int,
) -> Iterator[np.ndarray]:
    """Yield bounded batches of near-duplicate pairs from sorted posting lists keyed on ``shared_bytes`` bytes."""
    offsets = find_run_offsets(list_keys)
    is_last_level = shared_bytes == _POSITIONS - max_distance
    list_idx = offsets_to_parent_indices(offsets)
    is_short = np.diff(offsets) <= (
        _LARGE_LIST_THRESHOLD if is_last_level else _SHORT_LIST
    )
    pair_counts = (offsets[1:][list_idx] - np.arange(len(list_keys)) - 1) * is_short[
        list_idx
    ]
    for start, end in pairwise(
        find_run_offsets(np.cumsum(pair_counts) // _PAIRS_AT_ONCE).tolist()
    ):
        right_idx = ranges(np.arange(start, end) + 1, pair_counts[start:end])
        pairs = np.stack(
            [
                np.repeat(fingerprints[start:end], pair_counts[start:end]),
                fingerprints[right_idx],
            ]
        )
        yield pairs[:, _near(pairs[0] ^ pairs[1], max_distance)]
    if is_short.all():
        return
    if is_last_level:
        large_lists = (
            fingerprints[offsets[i] : offsets[i + 1]] for i in np.flatnonzero(~is_short)
        )
        yield np.hstack(
            [
                _find_large_list_edges(large_list, max_distance)
                for large_list in large_lists
            ]
        )
        return
    for position in range(shared_bytes, max_distance + shared_bytes + 1):
        if len(members := np.flatnonzero(~is_short[list_idx] & (positions < position))):
            next_keys = (
                list_idx[members] << 8 | fingerprints[members] >> 8 * position & 255
            )
            order = np.argsort(next_keys)
            next_positions = np.full(len(members), position)
            yield from _find_list_edges(
                next_keys[order],
                next_positions,
                fingerprints[members[order]],
                shared_bytes + 1,
                max_distance,
            )


def _build_edges(postings: DataFrame, max_distance: int) -> DataFrame:
    """Return spanning edges that connect the near-duplicate fingerprints within each ``list``."""
    edge_type = RecordType(EDGE_SCHEMA)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "list", _POSTINGS_AT_ONCE):
            edges = np.empty((2, 0), np.int64)
            for new_edges in _find_list_edges(
                *(column.to_numpy() for column in table.columns),
                _SHUFFLED_BYTES,
                max_distance,
            ):
                edges = np.stack(find_spanning_edges(*np.hstack([edges, new_edges])))
            yield edge_type.batch(*edges)

    partitioned_df = (
        postings.select("list", "position", "fingerprint")
        .repartition("list")
        .sortWithinPartitions("list")
    )
    return partitioned_df.mapInArrow(find_edges, edge_type.schema)


def _with_roots(fingerprints: DataFrame, roots: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        fingerprints,
        roots.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
    )
    return joined_df.withColumn("root", F.coalesce("root", "fingerprint"))


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, block_size: int = 4096
) -> DataFrame:
    """Add ``root``: the smallest ``fingerprint`` reachable via edges of Hamming distance at most ``max_distance``.

    Skewed posting lists that are too long for one task are split into blocks of about ``block_size``, then searched
    within each block and across blocks. The block size does not affect the result.
    """
    if not 0 <= max_distance <= _POSITIONS - _SHUFFLED_BYTES:
        raise ValueError(
            f"max_distance must be between 0 and {_POSITIONS - _SHUFFLED_BYTES}."
        )
    distinct_df, metrics = materialize_with_metrics(
        fingerprints.select("fingerprint").distinct()
    )
    # Never split an average-length list into blocks: intersection narrows it without pairwise comparison.
    block_size = max(block_size, metrics["rows"] // 256**_SHUFFLED_BYTES)
    postings = _build_postings(distinct_df, max_distance)
    block_counts = postings.groupBy("list").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    long_lists, metrics = materialize_with_metrics(block_counts.filter("blocks > 2"))
    long_lists = broadcast_if_small(long_lists, metrics["rows"])

    block_postings = lookup_join(postings, long_lists, ["list"], "left")
    block_postings = block_postings.withColumn(
        "list", F.xxhash64("list", _assign_block("blocks"))
    )
    roots = connected_components(_build_edges(block_postings, max_distance))
    if metrics["rows"]:
        skewed_postings = lookup_join(
            _build_postings(_with_roots(distinct_df, roots), max_distance),
            long_lists,
            ["list"],
            "left_semi",
        )
        cross_block_edges = _build_edges(
            _build_block_pairs(materialize(skewed_postings), block_size), max_distance
        )
        roots = connected_components(
            roots.withColumnRenamed("root", "parent").unionByName(cross_block_edges)
        )
    return _with_roots(fingerprints, roots)


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = materialize(
        with_fingerprints(
            select_with_doc_key(docs, "doc_id", "text"), shingle_words
        ).drop("text")
    )
    return link_fingerprints(fingerprints, max_distance)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the row's connected component.

    Texts are near duplicates if their fingerprints (see ``with_fingerprints``) differ in at most ``max_distance``
    bits, so all null and empty texts match. Each input row yields one output row and is clustered by its own text, even
    if its id is null or duplicated. A component with only null ids gets a null id. Other columns are ignored.
    """
    clustered_df = _cluster_documents(docs, shingle_words, max_distance)
    component_ids = clustered_df.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(clustered_df, component_ids, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last), unchanged, from each ``near_duplicate_groups`` cluster."""
    canonical_keys = (
        _cluster_documents(docs, shingle_words, max_distance)
        .groupBy("root")
        .agg(F.min(F.struct(*DOC_KEY)).alias("first"))
    )
    unique_docs = select_with_doc_key(docs, F.struct("*").alias("row")).dropDuplicates(
        DOC_KEY
    )
    return unique_docs.join(
        canonical_keys.select("first.*"), DOC_KEY, "left_semi"
    ).select("row.*")
