"""Exact substring deduplication by matching passages against the suffix automata of reference shards.

The corpus is its own reference, and matching every document against every shard would be quadratic, so
passages are routed first. Each window has an anchor, its minimizer (the word n-gram with the smallest hash), and
equal windows have equal anchors. A window with a unique anchor cannot be a duplicate. The others are routed to the
shard of the first document containing their anchor, which keeps a duplicated passage contiguous.

The automata then find exact matches on the words. Those of the busiest shards are broadcast, up to a size limit,
so their passages are matched without a shuffle. Every other shard is sent only to the tasks that match against it.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotdraw.llm.arrays import (
    sizes_to_offsets,
    build_range_mask,
    offsets_to_parent_indices,
    find_run_offsets,
)
from slotdraw.llm.suffix_automaton import SuffixAutomaton
from slotdraw.llm.texts import (
    DOC_KEY,
    Words,
    from_bytes,
    hash_ngrams,
    select_with_doc_key,
    not_white_space,
    slice_batches,
    to_utf8_bytes,
    with_computed_columns,
    join_results,
)
from slotdraw.operators.joins import lookup_join
from slotdraw.sources.scratch import (
    keeping_only_result,
    releasing_shuffles,
    materialize,
    materialize_for_lookup,
    materialize_with_metrics,
)
from slotdraw.sources.tables import RecordType

# A passage is identified by its document key and its word offset in that document.
_POSITION_COLUMNS = [*DOC_KEY, "start"]
_POSITION_DDL = "doc bigint, variant bigint, start int"
_ANCHOR_WORDS = 8
# Passages sharing an anchor all become reference text, unless it occurs more often than this; then they are rerouted.
_HOT_ANCHOR_THRESHOLD = 32
# Long documents are distributed across shards in sections of this many words. An anchor uses the highest section
# it occurs in, because short documents that quote a long one all have it in their first section.
_SECTION_WORDS = 1024
# Approximate amount of text matched per task, as a multiple of the shard size.
_STREAMED_PER_TASK = 64


def _find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes, taking the first on ties."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _is_first_in_row(anchors: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
    """Return a mask of each anchor's first occurrence in its row. The input must be ordered by row."""
    order = np.argsort(anchors, kind="stable")
    is_first = np.zeros(len(row_idx), bool)
    is_first[order[find_run_offsets(anchors[order], row_idx[order])[:-1]]] = True
    return is_first


def _extract_anchor_runs(
    passages: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Return one row per run of ``windows`` that share an ``anchor``, starting at word ``offset`` of a passage.

    ``fresh`` marks the first run with that anchor in its passage.
    """
    run_type = RecordType(
        f"{_POSITION_DDL}, offset int, windows int, anchor bigint, fresh boolean"
    )

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words(batch["text"])
            hashes = hash_ngrams(words.hashes(), anchor_words)
            row_idx, starts = words.windows(window)
            minimizers = _find_minimizers(hashes, window - anchor_words + 1)[starts]
            run_offsets = find_run_offsets(minimizers)
            row_idx = row_idx[run_offsets[:-1]]
            starts = starts[run_offsets[:-1]]
            anchors = hashes[minimizers[run_offsets[:-1]]].view(np.int64)
            position_cols = batch.select(_POSITION_COLUMNS).take(row_idx).columns
            yield run_type.batch(
                *position_cols,
                starts - words.bounds[row_idx],
                np.diff(run_offsets),
                anchors,
                _is_first_in_row(anchors, row_idx),
            )

    return passages.mapInArrow(find_runs, run_type.schema)


def _build_routes(runs: DataFrame, reference_predicate: str) -> DataFrame:
    """Collect each passage's ``routes``: runs with repeated anchors, with a shard key (``home``) and ``reference`` flag."""
    route_expr = f"struct(offset, windows, xxhash64(first_doc, section) AS home, {reference_predicate} AS reference)"
    with keeping_only_result(runs.sparkSession) as result:
        runs = materialize(runs)
        anchor_stats = runs.groupBy("anchor").agg(
            F.expr("count(*) AS occurrences"),
            F.expr("min(doc) AS first_doc"),
            F.expr(f"max(start + offset) div {_SECTION_WORDS} AS section"),
        )
        candidate_runs = lookup_join(
            runs, anchor_stats.filter("occurrences > 1"), ["anchor"]
        )
        return materialize(
            candidate_runs.groupBy(*_POSITION_COLUMNS).agg(
                F.expr(f"sort_array(collect_set({route_expr})) AS routes")
            ),
            result,
        )


def _route_passages(
    passages: DataFrame, window: int, anchor_words: int, reference_predicate: str
) -> tuple[DataFrame, int]:
    """Extract the passage segments with repeated anchors, each with its shard key (``home``) and ``reference`` flag.

    Also return the reference size in bytes. The SQL predicate may use ``fresh``, ``occurrences`` and ``first_doc``.
    """
    passages = passages.select(*_POSITION_COLUMNS, "text")
    routes = _build_routes(
        _extract_anchor_runs(passages, window, anchor_words), reference_predicate
    )
    segment_type = RecordType(
        f"{_POSITION_DDL}, home bigint, reference boolean, text binary"
    )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words(batch["text"])
            row_idx, (offsets, window_counts, shard_keys, is_reference) = (
                _flatten_struct_lists(batch["routes"])
            )
            # Gaps and islands: contiguous runs have the same number of skipped windows before them.
            segment_offsets = find_run_offsets(
                row_idx,
                shard_keys,
                is_reference,
                offsets - sizes_to_offsets(window_counts)[:-1],
            )
            first_runs = segment_offsets[:-1]
            row_idx = row_idx[segment_offsets[:-1]]
            first_words = words.bounds[row_idx] + offsets[first_runs]
            texts = words.passages(
                first_words,
                first_words + np.add.reduceat(window_counts, first_runs) + window - 1,
            )
            starts = batch["start"].to_numpy()[row_idx] + offsets[first_runs]
            yield segment_type.batch(
                *batch.select(DOC_KEY).take(row_idx).columns,
                starts,
                shard_keys[first_runs],
                is_reference[first_runs],
                texts,
            )

    segments = lookup_join(passages, routes, _POSITION_COLUMNS).mapInArrow(
        extract_segments, segment_type.schema
    )
    materialized_df, metrics = materialize_with_metrics(
        segments, size=F.expr("sum(IF(reference, length(text), 0))")
    )
    return materialized_df, metrics["size"] or 0


def _flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten an array of struct lists into parent row indices and one array per field."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    return offsets_to_parent_indices(sizes_to_offsets(sizes)), [
        field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
    ]


def _shard_passages(docs: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Assign each candidate passage to the ``shard`` whose reference contains its windows' first occurrences."""
    passages = select_with_doc_key(docs, F.lit(0).alias("start"), "text")
    by_anchor, regular_bytes = _route_passages(
        passages,
        window,
        min(_ANCHOR_WORDS, window),
        f"occurrences <= {_HOT_ANCHOR_THRESHOLD}",
    )
    # With whole windows as anchors, only first occurrences are needed as reference, however many duplicates exist.
    by_window, hot_bytes = _route_passages(
        by_anchor.filter("NOT reference"), window, window, "doc = first_doc AND fresh"
    )
    n_regular_shards, n_hot_shards = (
        max(1, math.ceil(total / shard_bytes)) for total in (regular_bytes, hot_bytes)
    )
    return (
        by_anchor.filter("reference")
        .withColumn("shard", F.pmod("home", F.lit(n_regular_shards)))
        .unionByName(
            by_window.withColumn(
                "shard", n_regular_shards + F.pmod("home", F.lit(n_hot_shards))
            )
        )
        .drop("home")
    )


def _iter_passages_with_positions(
    passages: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[tuple, bytes]]:
    return zip(
        zip(*(passages[name].to_pylist() for name in _POSITION_COLUMNS)),
        passages["text"].to_pylist(),
    )


def _compiled(shard: pa.Table) -> SuffixAutomaton:
    return SuffixAutomaton.of(
        _iter_passages_with_positions(shard.filter(shard["reference"]))
    )


def _find_repeated_spans(
    passages: DataFrame, window: int, shard_bytes: int, broadcast_shards: int
) -> DataFrame:
    """Match each passage against its shard's automaton and return duplicate word spans as ``[start, end)``."""
    span_type = RecordType(f"{_POSITION_DDL}, end int")

    def match_passages(
        rows: pa.Table | pa.RecordBatch, get_automaton: Callable[[int], SuffixAutomaton]
    ) -> pa.Table:
        return span_type.table(
            (*position[:2], position[2] + start, position[2] + end)
            for shard, (position, text) in zip(
                rows["shard"].to_pylist(), _iter_passages_with_positions(rows)
            )
            for start, end in get_automaton(shard).repeated_spans(
                position, text, window
            )
        )

    def serialize_automaton(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "automaton": [pickle.dumps(tuple(_compiled(shard)))],
            }
        )

    def match_broadcast_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_automaton = cache(
            lambda shard: SuffixAutomaton(*pickle.loads(automata.value[shard]))
        )
        for batch in slice_batches(batches):
            yield from match_passages(batch, get_automaton).to_batches()

    def compile_and_match(shard: pa.Table) -> pa.Table:
        automaton = _compiled(shard)
        return match_passages(
            shard.filter(pc.equal(shard["task"], shard["own_task"])),
            lambda _: automaton,
        )

    size_aggs = F.expr("sum(length(text)) AS streamed"), F.expr(
        "sum(IF(reference, length(text), 0)) AS size"
    )
    shard_stats = materialize(passages.groupBy("shard").agg(*size_aggs))
    broadcast_candidates = shard_stats.filter(F.col("size") <= 2 * shard_bytes).orderBy(
        F.desc("streamed"), "shard"
    )
    is_broadcast = F.col("shard").isin(
        [row.shard for row in broadcast_candidates.take(broadcast_shards)]
    )
    references = passages.filter(is_broadcast & F.col("reference")).groupBy("shard")
    automata_df = references.applyInArrow(
        serialize_automaton, "shard bigint, automaton binary"
    )
    automata = passages.sparkSession.sparkContext.broadcast(dict(automata_df.collect()))

    task_counts = shard_stats.select(
        "shard",
        F.ceil(F.col("streamed") / (_STREAMED_PER_TASK * shard_bytes)).alias("tasks"),
    )
    salted_df = (
        lookup_join(
            passages.filter(~is_broadcast),
            materialize_for_lookup(task_counts.filter("tasks > 1")),
            ["shard"],
            "left",
        )
        .fillna(1, "tasks")
        .withColumn("own_task", F.pmod(F.xxhash64(*_POSITION_COLUMNS), "tasks"))
        .withColumn(
            "task",
            F.explode(F.expr("IF(reference, sequence(0, tasks - 1), array(own_task))")),
        )
    )
    map_side_spans = passages.filter(is_broadcast).mapInArrow(
        match_broadcast_shards, span_type.schema
    )
    return map_side_spans.unionByName(
        salted_df.groupBy("shard", "task").applyInArrow(
            compile_and_match, span_type.schema
        )
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> tuple:
    """Remove the words in ``spans`` and their trailing whitespace. Return texts, total and removed word counts."""
    data, offsets = to_utf8_bytes(texts, ending=b" ")
    in_word = not_white_space(data)
    word_starts = np.append(np.flatnonzero(in_word & ~np.roll(in_word, 1)), len(data))
    word_offsets = np.searchsorted(word_starts, offsets)
    row_idx, (starts, ends) = _flatten_struct_lists(spans)
    starts = starts + word_offsets[row_idx]
    ends = ends + word_offsets[row_idx]
    cumulative_removed = sizes_to_offsets(
        build_range_mask(starts, ends, word_offsets[-1])
    )[word_offsets]
    keep_mask = ~build_range_mask(
        word_starts[starts],
        np.minimum(word_starts[ends], offsets[row_idx + 1]),
        len(data),
    )
    keep_mask[offsets[1:] - 1] = False
    cleaned_texts = from_bytes(
        data[keep_mask],
        sizes_to_offsets(np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)),
        pa.string(),
    )
    return (
        pc.if_else(texts.is_valid(), cleaned_texts, None),
        np.diff(word_offsets),
        np.diff(cumulative_removed),
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    shard_bytes: int = 64 << 10,
    broadcast_shards: int = 16,
) -> DataFrame:
    """Remove from ``text`` every word in a sequence of ``window`` words that also starts earlier in the corpus.

    The corpus is ordered by ``doc_id``, then word offset. Duplicates are detected on the original input, before any
    removal. Words are split on ASCII whitespace and compared exactly, and the remaining text keeps its formatting.
    Adds ``n_words`` (before removal), ``n_removed`` and ``repeats`` (word index spans, which may overlap).

    Each shard holds about ``shard_bytes`` of reference text. At most ``broadcast_shards`` shards are broadcast,
    each with a measured size of at most twice that. Neither setting affects the result.

    Null texts stay null and, like empty texts, have no words. Null ``doc_id`` values sort last, and different texts
    with the same id are ordered by hash. Rows with the same id and text count as one document and each get its
    result. Other columns are preserved unless an output column replaces them. Empty input yields empty output.
    """
    sorted_spans = F.expr("sort_array(collect_set(struct(start, end))) AS repeats")
    with releasing_shuffles(docs.sparkSession), keeping_only_result(
        docs.sparkSession
    ) as result:
        spans = _find_repeated_spans(
            _shard_passages(docs, window, shard_bytes),
            window,
            shard_bytes,
            broadcast_shards,
        )
        repeats = materialize(spans.groupBy(*DOC_KEY).agg(sorted_spans), result)
    annotated_df = join_results(docs, repeats).withColumn(
        "repeats", F.coalesce("repeats", F.array())
    )
    return with_computed_columns(
        annotated_df,
        _remove_spans,
        "text string, n_words bigint, n_removed bigint",
        "text",
        "repeats",
    )
