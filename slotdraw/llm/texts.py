"""Working on whole Arrow batches of texts: their bytes, their words, and columns computed from them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotdraw.llm.arrays import sizes_to_offsets, mix64, ranges, find_run_offsets
from slotdraw.operators.joins import lookup_join
from slotdraw.sources.tables import RecordType

# Texts are handled about this many bytes at a time, which bounds the arrays made from them.
SLICE_BYTES = 1 << 20
# The number of bytes in a UTF-8 character, by its first byte.
UTF8_WIDTH = np.repeat([1, 2, 3, 4], [0xC0, 0x20, 0x10, 0x10])
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# What ``keyed`` adds: a document's place in the order of the corpus.
DOC_KEY = ["doc", "variant"]


def to_utf8_bytes(
    texts: pa.Array, ending: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each followed by ``ending``, and the bounds of each text. Null counts as empty."""
    binary = pa.large_binary()
    filled = pc.fill_null(texts.cast(binary), b"")
    joined = pc.binary_join_element_wise(
        filled, pa.scalar(b"", binary), pa.scalar(ending, binary)
    )
    bounds = sizes_to_offsets(pc.binary_length(joined).to_numpy())
    return np.frombuffer(joined.buffers()[2] or b"", np.uint8)[: bounds[-1]], bounds


def from_bytes(data: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The string or binary array whose values lie between ``bounds`` in ``data``."""
    return pa.Array.from_buffers(
        kind,
        len(bounds) - 1,
        [None, *map(pa.py_buffer, (bounds.astype(np.int32), data))],
    )


def classify_wide_characters(
    data: np.ndarray, classify: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Where the characters beyond ASCII start, and their classes. ``classify`` sees each distinct one once."""
    starts = np.flatnonzero(data >= 0xC0)
    encoded = data.take(starts[:, None] + np.arange(4), mode="clip") * (
        np.arange(4) < UTF8_WIDTH[data[starts], None]
    )
    distinct, which = np.unique(encoded.view(np.uint32).ravel(), return_inverse=True)
    classes = [
        classify(character.decode(errors="replace")[0])
        for character in distinct.view("S4").tolist()
    ]
    return starts, np.array(classes, np.uint8)[which]


def not_white_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are none of space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


class Words:
    """The words of a batch of texts, numbered through the batch. A word is a run of bytes that pass ``in_word``.

    ``data`` holds each word followed by one space. Word ``i`` starts at ``starts[i]``, and text ``t`` has the
    words from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    def __init__(
        self,
        texts: pa.Array,
        in_word: Callable[[np.ndarray], np.ndarray] = not_white_space,
    ):
        data, byte_bounds = to_utf8_bytes(texts, ending=b" ")
        inside = in_word(data)
        closing = np.roll(inside, 1) & ~inside
        kept = inside | closing
        spaces = np.flatnonzero(closing[kept])
        self.data = data[kept]
        self.data[spaces] = 0x20
        self.starts = np.concatenate([[0], spaces + 1])
        self.bounds = np.searchsorted(np.flatnonzero(closing), byte_bounds)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, which is read eight bytes at a time."""
        sizes = np.diff(self.starts)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        octets = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def read(places: np.ndarray, left: np.ndarray) -> np.ndarray:
            return mix64(
                octets[places] << (64 - 8 * np.minimum(left, 8)).view(np.uint64)
            )

        hashes = read(self.starts[:-1], sizes)
        long = np.flatnonzero(sizes > 8)
        further = (sizes[long] - 1) // 8
        word = np.repeat(long, further)
        skipped = 8 * ranges(1, further)
        later_octets = read(self.starts[word] + skipped, sizes[word] - skipped)
        np.add.at(hashes, word, mix64(later_octets + skipped.view(np.uint64)))
        return mix64(hashes + sizes.view(np.uint64))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The text and the first word of every run of ``width`` words within one text."""
        per_text = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(per_text)), per_text), ranges(
            self.bounds[:-1], per_text
        )

    def passages(self, firsts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The words from each of ``firsts`` up to its end, joined by single spaces. No range may be empty."""
        data = self.data.tobytes()
        return [
            data[start:end]
            for start, end in zip(
                self.starts[firsts].tolist(), (self.starts[ends] - 1).tolist()
            )
        ]


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` words from each word on, as far as there are that many."""
    grams = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        grams *= ODD_MULTIPLIER
        grams += hashes[shift : shift + len(grams)]
    return mix64(grams)


def _slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    return pairwise(
        find_run_offsets(sizes_to_offsets(sizes)[:-1] // SLICE_BYTES).tolist()
    )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has about ``SLICE_BYTES`` in its column ``text``. No text is cut."""
    for batch in batches:
        for start, end in _slice_bounds(batch["text"]):
            yield batch[start:end]


def columns_except(frame: DataFrame, names: Iterable[str]) -> list[Column]:
    left_out = {name.lower() for name in names}
    return [
        F.col("`" + name.replace("`", "``") + "`")
        for name in frame.columns
        if name.lower() not in left_out
    ]


def with_computed_columns(
    frame: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    *inputs: Column | str,
) -> DataFrame:
    """Add the columns of ``schema``, in place of any that have their names, without a shuffle.

    ``compute`` gets Arrow arrays of ``inputs``, of which the first holds texts, and returns an array per
    column. The other columns of ``frame`` never leave the JVM.
    """
    result = RecordType(schema)

    def on_batch(*arrays: pa.Array) -> pa.Array:
        parts = [
            compute(*(array[start:end] for array in arrays))
            for start, end in _slice_bounds(arrays[0])
        ]
        return pa.concat_arrays(
            [result.batch(*part).to_struct_array() for part in parts]
        )

    computed = F.arrow_udf(on_batch, result.schema)(*inputs)
    # As a generator, the function is evaluated once, however many filters and projections use its columns.
    return frame.select(
        *columns_except(frame, result.schema.names), F.inline_outer(F.array(computed))
    )


def select_with_doc_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """``KEY`` and ``columns``. The key is never null, and is equal for rows with the same ``doc_id`` and ``text``.

    Keys sort by ``doc_id``, nulls last, and different texts under one id by their hash.
    """
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return docs.select(doc.alias("doc"), F.xxhash64("text").alias("variant"), *columns)


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Add the columns of ``results``, which is unique in ``KEY``, in place of any that have their names."""
    added = [name for name in results.columns if name not in DOC_KEY]
    rows = select_with_doc_key(
        docs, F.struct(*columns_except(docs, added)).alias("row")
    )
    return lookup_join(rows, results, DOC_KEY, "left").select("row.*", *added)


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Let ``operator`` drop rows and change ``text``. All other columns stay as they are, whatever their names."""
    others = F.struct(*columns_except(docs, ["text"])).alias("others")
    shown = docs.select(
        *(name for name in ("doc_id", "text") if name in docs.columns), others
    )
    return operator(shown).select("text", "others.*").select(*columns_except(docs, []))
