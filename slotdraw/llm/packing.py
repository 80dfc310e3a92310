"""Pack tokenized documents into training sequences that each fit one context window.

Each document is tokenized once and materialized as full windows plus one shorter piece. Only the histogram of
piece lengths is collected to the driver to build the packing plan. Pieces are then joined to the plan by length and
rank within that length. Ranks are computed per partition, so a common length is never shuffled to a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotdraw.llm.arrays import sizes_to_offsets, offsets_to_parent_indices, ranges
from slotdraw.llm.packing_plan import Placement, plan_packing
from slotdraw.llm.texts import from_bytes, slice_batches
from slotdraw.llm.tokenization import Tokenizer
from slotdraw.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_for_lookup,
)
from slotdraw.sources.tables import RecordType, create_local_df

ID_BYTES = 4


def _split_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, window: int, end_id: int
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``window`` tokens.

    Each piece records its partition ID (``part``) and its ``rank`` among same-length pieces in that partition.
    """
    piece_type = RecordType(
        "doc_id bigint, doc_tokens bigint, start bigint, piece_length bigint, part int, rank bigint, ids binary"
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_counts = np.zeros(window + 1, np.int64)
        for batch in slice_batches(batches):
            ids, offsets = tokenizer.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            token_counts = np.diff(offsets) + 1
            pieces_per_doc = -(-token_counts // window)
            doc_indices = offsets_to_parent_indices(sizes_to_offsets(pieces_per_doc))
            starts = window * ranges(0, pieces_per_doc)
            lengths = np.minimum(token_counts[doc_indices] - starts, window)
            histogram = np.bincount(lengths, minlength=window + 1)
            ranks = np.empty_like(lengths)
            ranks[np.argsort(lengths, kind="stable")] = ranges(
                running_counts, histogram
            )
            running_counts += histogram
            partition_ids = np.full(len(doc_indices), TaskContext.get().partitionId())
            binary_ids = from_bytes(
                ids, ID_BYTES * sizes_to_offsets(lengths), pa.binary()
            )
            yield piece_type.batch(
                batch["doc_id"].take(doc_indices),
                token_counts[doc_indices],
                starts,
                lengths,
                partition_ids,
                ranks,
                binary_ids,
            )

    return docs.select("doc_id", "text").mapInArrow(
        tokenize_and_split, piece_type.schema
    )


def pack_documents(
    docs: DataFrame,
    window: int = 1024,
    end_id: int = 0,
    max_padding: int = 8,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and pack the result into sequences of at most ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids``
    (little-endian uint32), ``doc_tokens``, ``sequence_id`` (consecutive from 0) and ``offset`` in that sequence.
    Every token belongs to exactly one piece. Documents are split after each full window, and elsewhere only if a
    sequence would otherwise need more than ``max_padding`` padding tokens.

    A null or empty text produces only the end token. Each row is treated as a document, including duplicates and
    rows with a null ``doc_id``. Pieces of equal length are assigned in input order. Other columns are ignored, and
    empty input produces no pieces.
    """
    spark = docs.sparkSession
    pieces = materialize(
        _split_into_pieces(docs, Tokenizer(spark, tokenizer_path), window, end_id)
    )
    running_total = F.sum("pieces").over(
        Window.partitionBy("piece_length").orderBy("part")
    )
    partition_counts = pieces.groupBy("piece_length", "part").agg(
        F.count("*").alias("pieces")
    )
    partition_counts = materialize_for_lookup(
        partition_counts.withColumn("earlier", running_total - F.col("pieces"))
    )

    histogram = np.zeros(window + 1, np.int64)
    for length, count in (
        partition_counts.groupBy("piece_length").sum("pieces").collect()
    ):
        histogram[length] = count
    placements = plan_packing(histogram, max_padding)
    plan_df = create_local_df(
        spark, placements, ", ".join(f"`{name}` bigint" for name in Placement._fields)
    )

    return (
        pieces.join(partition_counts, ["piece_length", "part"])
        .join(broadcast_if_small(plan_df, len(placements)), "piece_length")
        .withColumn("turn", F.expr("earlier + rank - first_rank"))
        .filter("turn >= 0 AND turn < count")
        .selectExpr(
            "doc_id",
            "start + skip AS start",
            "length",
            f"substring(ids, int(skip) * {ID_BYTES} + 1, int(length) * {ID_BYTES}) AS ids",
            "doc_tokens",
            "first_sequence + turn AS sequence_id",
            "offset",
        )
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of ``pack_documents`` into one row per sequence, ready for a data loader.

    Returns ``sequence_id``, ``n_tokens``, the ``doc_ids`` and ``offsets`` of the pieces, and the concatenated
    ``ids``, which are padded to ``window`` tokens unless ``n_tokens`` is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    byte_length_expr = (
        f"int(IF(bit_count(n_tokens) = 1, n_tokens, {window})) * {ID_BYTES}"
    )
    pad_hex = pad_id.to_bytes(ID_BYTES, "little").hex()
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            f"rpad(aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)), {byte_length_expr}, X'{pad_hex}') AS ids",
        )
    )
