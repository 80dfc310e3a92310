"""Detect documents that contain benchmark items, even with passages reordered, using greedy string tiling.

A *seed* is a word n-gram of the minimum tile length. A size-bounded Bloom filter of the benchmark's seeds
prefilters each document to the seeds that a tile could cover; most documents have none. A join on seeds then
generates candidate document-item pairs. Each pair is tiled using only its shared seeds, so a document that quotes
a whole benchmark costs no more than one document per item would. The benchmark may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotdraw.llm.arrays import ranges, find_run_offsets
from slotdraw.llm.texts import (
    DOC_KEY,
    UTF8_WIDTH,
    Words,
    classify_wide_characters,
    hash_ngrams,
    select_with_doc_key,
    slice_batches,
    with_computed_columns,
    join_results,
)
from slotdraw.llm.tiling import greedy_tiles
from slotdraw.operators.joins import lookup_join
from slotdraw.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_for_lookup,
    materialize_with_metrics,
)
from slotdraw.sources.tables import RecordType

_FILTER_BITS_PER_SEED = 256
# Capping the Bloom filter size lets more false positives reach the join, but never causes false negatives.
_MAX_FILTER_BITS = 1 << 28


def _is_alphanumeric(data: np.ndarray) -> np.ndarray:
    mask = ((data >= ord("a")) & (data <= ord("z"))) | (
        (data >= ord("0")) & (data <= ord("9"))
    )
    starts, is_alphanumeric = classify_wide_characters(data, str.isalnum)
    starts = starts[is_alphanumeric > 0]
    mask[ranges(starts, UTF8_WIDTH[data[starts]])] = True
    return mask


def _normalize_words(texts: pa.Array) -> Words:
    """Tokenize into case-folded alphanumeric words, so that matching ignores case and punctuation."""
    return Words(
        pa.array(
            [text and text.casefold() for text in texts.to_pylist()], pa.large_string()
        ),
        _is_alphanumeric,
    )


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values.view(np.int64)
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, min_match: int
) -> tuple[DataFrame, int]:
    """Return the deduplicated items with their hashed ``words`` and ``seeds``, and their total word count."""

    def hash_texts(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        words = _normalize_words(texts)
        hashes, (_, starts) = words.hashes(), words.windows(min_match)
        seeds = hash_ngrams(hashes, min_match)[starts]
        return _to_list_array(hashes, words.bounds), _to_list_array(
            seeds, np.searchsorted(starts, words.bounds)
        )

    items = (
        with_computed_columns(
            benchmark.select("item_id", "text"),
            hash_texts,
            "words array<bigint>, seeds array<bigint>",
            "text",
        )
        .groupBy("words", "seeds")
        .agg(F.expr("bigint(min(item_id)) AS item_id"))
        .withColumn("item", F.xxhash64("words"))
    )
    materialized, metrics = materialize_with_metrics(
        items, words=F.sum(F.size("words"))
    )
    return materialized, metrics["words"] or 0


def _extract_document_seeds(
    docs: DataFrame, items: DataFrame, seed_count: int, min_match: int
) -> DataFrame:
    """Return one row per document and ``seed`` that passes the Bloom filter, with its start positions in ``places``."""
    num_bits = min(_FILTER_BITS_PER_SEED << seed_count.bit_length(), _MAX_FILTER_BITS)
    set_bits = (
        items.selectExpr("explode(seeds) AS seed")
        .selectExpr(
            f"explode(array(seed & {num_bits - 1}, shiftright(seed, 32) & {num_bits - 1})) AS bit"
        )
        .groupBy(F.expr("bit div 64 AS cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[set_bits["cell"].to_numpy()] = set_bits["bits"].to_numpy()
    bloom_filter = docs.sparkSession.sparkContext.broadcast(bitset)
    seed_type = RecordType(
        "doc bigint, variant bigint, seed bigint, places array<bigint>"
    )

    def is_bit_set(values: np.ndarray) -> np.ndarray:
        return bloom_filter.value[(values & num_bits - 1) >> 6] >> (values & 63) & 1 > 0

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = _normalize_words(batch["text"])
            seeds = hash_ngrams(words.hashes(), min_match).view(np.int64)
            starts = np.flatnonzero(is_bit_set(seeds))
            row_idx = np.searchsorted(words.bounds, starts, "right") - 1
            is_candidate = is_bit_set(seeds[starts] >> 32) & (
                starts + min_match <= words.bounds[row_idx + 1]
            )
            order = np.lexsort((seeds[starts[is_candidate]], row_idx[is_candidate]))
            starts = starts[is_candidate][order]
            row_idx = row_idx[is_candidate][order]
            run_offsets = find_run_offsets(row_idx, seeds[starts])
            run_starts = run_offsets[:-1]
            positions = _to_list_array(starts - words.bounds[row_idx], run_offsets)
            yield seed_type.batch(
                *batch.select(DOC_KEY).take(row_idx[run_starts]).columns,
                seeds[starts[run_starts]],
                positions,
            )

    return materialize(
        select_with_doc_key(docs, "text")
        .mapInArrow(extract_seeds, seed_type.schema)
        .distinct()
    )


def _find_seeds_in_corpus(items: DataFrame, doc_seeds: DataFrame) -> DataFrame:
    """Return item seeds found in the corpus, with their item position (``place``) and document frequency (``usage``)."""
    seeds = items.selectExpr(
        "item", "size(words) AS size", "posexplode(seeds) AS (place, seed)"
    )
    return lookup_join(seeds, doc_seeds.groupBy("seed").count(), ["seed"]).withColumn(
        "usage", F.struct("count", "seed")
    )


def _select_item_seeds(
    seeds: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return the distinct seeds of items that can reach ``min_coverage``, each with its first ``start``.

    ``telling`` marks the seeds used to generate candidate pairs (prefix filtering). It is false for the most frequent
    seeds in the corpus, as long as those alone cannot reach the threshold. Any document that reaches it contains one
    of the remaining seeds, so boilerplate phrases generate no candidates and no match is missed.
    """
    seed_words = seeds.withColumn(
        "word", F.explode(F.expr(f"sequence(place, place + {min_match - 1})"))
    )
    coverage = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("usage"))
    ) / F.col("size")
    frequency_cutoffs = (
        seed_words.groupBy("item", "size", "word")
        .agg(F.max("usage").alias("usage"))
        .withColumn("coverage", coverage)
        .filter(F.col("coverage") >= min_coverage)
        .groupBy("item")
        .agg(F.max("usage").alias("needed"))
    )
    grouped_seeds = seeds.join(frequency_cutoffs, "item").groupBy(
        "item", "seed", F.expr("usage <= needed AS telling")
    )
    return materialize_for_lookup(grouped_seeds.agg(F.min("place").alias("start")))


def _with_shared_seeds(
    pairs: DataFrame, item_seeds: DataFrame, doc_seeds: DataFrame
) -> DataFrame:
    """Add ``shared``: the item position (``start``) and document positions (``places``) of each seed a pair shares."""
    matched = lookup_join(pairs.join(item_seeds, "item"), doc_seeds, [*DOC_KEY, "seed"])
    return matched.groupBy(*DOC_KEY, "item").agg(
        F.expr("collect_list(struct(start, places)) AS shared")
    )


def _build_excerpt(
    wanted: list[int], shared_seeds: list[dict], min_match: int
) -> tuple[list, list]:
    """Return the document positions and words covered by seeds shared with an item, with None marking each gap."""
    words_by_position = {}
    for seed in shared_seeds:
        for position in seed["places"]:
            words_by_position.update(
                enumerate(wanted[seed["start"] : seed["start"] + min_match], position)
            )
    positions = sorted(
        words_by_position.keys() | {position + 1 for position in words_by_position}
    )
    return positions, [words_by_position.get(position) for position in positions]


def _compute_tile_overlap(pairs: DataFrame, min_match: int) -> DataFrame:
    overlap_type = RecordType(
        "doc bigint, variant bigint, item_id bigint, coverage double, "
        "tiles array<struct<item_start: int, doc_start: int, length: int>>"
    )

    def tile_pair(pair: dict) -> tuple:
        positions, words = _build_excerpt(pair["wanted"], pair["shared"], min_match)
        tiles = sorted(
            (start, positions[idx], size)
            for start, idx, size in greedy_tiles(pair["wanted"], words, min_match)
        )
        coverage = sum(size for _, _, size in tiles) / len(pair["wanted"])
        return pair["doc"], pair["variant"], pair["item_id"], coverage, tiles

    def tile_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from overlap_type.table(
                tile_pair(pair.as_py()) for pair in batch.to_struct_array()
            ).to_batches()

    return pairs.mapInArrow(tile_partition, overlap_type.schema)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.5
) -> DataFrame:
    """Add ``contaminated``: whether tiles from ``text`` cover at least ``min_coverage`` of a benchmark item's words.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Tiles are non-overlapping matches of at least
    ``min_match`` words, in any order, ignoring case and punctuation. Also adds ``n_items``, the number of distinct
    items that meet the threshold, and the ``item_id``, ``coverage`` and ``tiles`` of the best match (ties are broken
    by smallest id). For an uncontaminated document these are 0, null, 0 and null.

    Texts and items that are null or shorter than ``min_match`` never match, and an empty benchmark flags nothing.
    Items with identical words are deduplicated, keeping the smallest id. Every row of ``docs`` is kept and evaluated
    on its own text, even if its id is null or duplicated. Input columns are preserved unless a new one replaces them.
    """
    items, word_count = _prepare_benchmark_items(benchmark, min_match)
    doc_seeds = _extract_document_seeds(docs, items, word_count, min_match)
    item_seeds = _select_item_seeds(
        _find_seeds_in_corpus(items, doc_seeds), min_match, min_coverage
    )
    pairs = (
        doc_seeds.join(item_seeds.filter("telling"), "seed")
        .select(*DOC_KEY, "item")
        .distinct()
    )
    item_words = broadcast_if_small(
        items.selectExpr("item", "item_id", "words AS wanted"), word_count
    )
    overlaps = _compute_tile_overlap(
        lookup_join(
            _with_shared_seeds(pairs, item_seeds, doc_seeds), item_words, ["item"]
        ),
        min_match,
    )

    best_match = F.expr(
        "min(struct(-coverage, item_id IS NULL, item_id, coverage, tiles)) AS best"
    )
    matches = (
        overlaps.filter(F.col("coverage") >= min_coverage)
        .groupBy(*DOC_KEY)
        .agg(F.expr("count(*) AS n_items"), best_match)
    )
    matches = matches.selectExpr(
        *DOC_KEY,
        "true AS contaminated",
        "n_items",
        "best.item_id",
        "best.coverage",
        "best.tiles",
    )
    matches, metrics = materialize_with_metrics(matches, tiles=F.sum(F.size("tiles")))
    flagged = join_results(docs, broadcast_if_small(matches, metrics["tiles"] or 0))
    defaults = {"contaminated": False, "n_items": 0, "coverage": 0.0}
    return flagged.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    )
