"""Token counting and encoding using a finite-state transducer and a parallel prefix scan.

Texts are split into fixed-size chunks, regardless of token boundaries, and the chunks are processed in parallel.
A chunk's *state map* gives the exit state and the number of emitted tokens for each possible entry state. Maps
compose associatively, so a parallel prefix scan finds the actual state and cumulative token count at every chunk
in a logarithmic number of steps. One long text therefore parallelizes as well as many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotdraw.llm.arrays import sizes_to_offsets, pad_to_rows
from slotdraw.llm.texts import with_computed_columns
from slotdraw.llm.transducer import (
    COUNT_MASK,
    END_SYMBOL,
    START,
    STATE_MASK,
    Transducer,
    read_vocabulary,
)

CHUNK_BYTES = 128
_CHUNKS_PER_SCAN = 10_000
# After this many symbols, the state rarely depends on the initial state.
_WARMUP_LENGTH = 16


def compose_prefixes(
    exits: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute an inclusive prefix scan of the chunk state maps by recursive doubling.

    From its local state index ``s``, chunk ``c`` emits ``counts[c, s]`` tokens and enters the next chunk at that
    chunk's local state index ``exits[c, s]``. The result has the same layout but covers chunks 0 through ``c``.
    """
    exits = exits.copy()
    counts = counts.copy()
    stride = 1
    while stride < len(exits):
        prefix_exits = exits[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], prefix_exits, axis=1
        )
        exits[stride:] = np.take_along_axis(exits[stride:], prefix_exits, axis=1)
        stride *= 2
    return exits, counts


def _scan(
    transducer: Transducer, chunks: np.ndarray, state: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scan consecutive chunks from ``state`` and return each chunk's transitions and cumulative token count.

    Each state map is evaluated at a predicted entry state, then at every exit state of the previous chunk.
    """
    predicted = (
        transducer.run(chunks[:-1, -_WARMUP_LENGTH:], np.full(len(chunks) - 1, START))[
            :, -1
        ]
        & STATE_MASK
    )
    chunk_idx = np.arange(len(chunks))
    entry_states = np.concatenate([[state], predicted])
    state_idx = np.zeros_like(chunk_idx)
    num_states = np.ones_like(chunk_idx)
    state_maps = np.zeros((4, len(chunks), 0), np.int64)
    paths = []
    num_paths = 0
    while len(chunk_idx):
        if state_idx.max() == state_maps.shape[2]:
            state_maps = np.pad(state_maps, ((0, 0), (0, 0), (0, 1)))
            state_maps[0, :, -1] = -1
        entries, exits, counts, path_ids = state_maps
        paths.append(transducer.run(chunks[chunk_idx], entry_states))
        entries[chunk_idx, state_idx], counts[chunk_idx, state_idx] = entry_states, (
            paths[-1] & COUNT_MASK
        ).sum(axis=1)
        path_ids[chunk_idx, state_idx] = num_paths + np.arange(len(chunk_idx))
        num_paths += len(chunk_idx)

        has_next = chunk_idx + 1 < len(chunks)
        next_idx = chunk_idx[has_next] + 1
        exit_states = paths[-1][has_next, -1] & STATE_MASK
        matches = entries[next_idx] == exit_states[:, None]
        is_new = ~matches.any(axis=1)
        exits[chunk_idx[has_next], state_idx[has_next]] = np.where(
            is_new, num_states[next_idx], matches.argmax(axis=1)
        )
        chunk_idx = next_idx[is_new]
        entry_states = exit_states[is_new]
        state_idx = num_states[next_idx[is_new]]
        num_states[chunk_idx] += 1

    exits, counts = compose_prefixes(exits, counts)
    actual_idx = np.concatenate([[0], exits[:-1, 0]])
    transitions = paths[0]
    mispredicted = np.flatnonzero(actual_idx)
    if len(mispredicted):
        transitions[mispredicted] = np.concatenate(paths[1:])[
            path_ids[mispredicted, actual_idx[mispredicted]] - len(chunks)
        ]
    return transitions, counts[:, 0]


class Tokenizer:
    """A byte-level BPE tokenizer for Spark tasks that produces the same ids as the ``tokenizers`` library.

    Only the vocabulary is broadcast. Each Python worker compiles it and caches the transducer for later tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        chunk_bytes: int = CHUNK_BYTES,
    ):
        self._shared = spark.sparkContext.broadcast(
            {"vocabulary": read_vocabulary(path)}
        )
        self._chunk_bytes = chunk_bytes

    @property
    def _machine(self) -> Transducer:
        worker_cache = self._shared.value
        if "machine" not in worker_cache:
            worker_cache["machine"] = Transducer(**worker_cache["vocabulary"])
        return worker_cache["machine"]

    def _chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return pad_to_rows(*self._machine.symbols(texts), self._chunk_bytes, END_SYMBOL)

    def _scans(self, chunks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield per-chunk transitions and token counts in batches of at most ``_CHUNKS_PER_SCAN`` chunks."""
        state = START
        for start in range(0, len(chunks), _CHUNKS_PER_SCAN):
            state = self._machine.within_memory(state)
            transitions, cumulative_counts = _scan(
                self._machine, chunks[start : start + _CHUNKS_PER_SCAN], state
            )
            yield transitions, np.diff(cumulative_counts, prepend=0)
            state = transitions[-1, -1] & STATE_MASK

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text without materializing token ids. Requires at least one text."""
        chunks, offsets = self._chunks(texts)
        return np.diff(
            sizes_to_offsets(
                np.concatenate([counts for _, counts in self._scans(chunks)])
            )[offsets]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Requires at least one text."""
        chunks, offsets = self._chunks(texts)
        ids, counts = zip(
            *(
                (self._machine.tokens(paths.ravel()), counts)
                for paths, counts in self._scans(chunks)
            )
        )
        return np.concatenate(ids), sizes_to_offsets(np.concatenate(counts))[offsets]


def count_tokens(
    docs_df: DataFrame,
    tokenizer_path: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for the full ``text`` of each row, in one pass without a shuffle.

    No BOS or EOS token is added, and a special token's string inside a text counts as a single token. Both counts
    are 0 for null and empty texts. All rows, including duplicates, and all other columns are preserved. Existing
    columns with the output names are replaced. Empty input produces an empty DataFrame.
    """
    tokenizer = Tokenizer(docs_df.sparkSession, tokenizer_path, chunk_bytes)
    with_bytes_df = docs_df.withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    )
    return with_computed_columns(
        with_bytes_df, lambda texts: [tokenizer.count(texts)], "n_tokens bigint", "text"
    )
