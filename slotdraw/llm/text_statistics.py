"""Document-level features that distinguish prose from low-quality text in any language with space-delimited words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slotdraw.llm.arrays import offsets_to_parent_indices, find_run_offsets
from slotdraw.llm.texts import (
    Words,
    classify_wide_characters,
    hash_ngrams,
    to_utf8_bytes,
    with_computed_columns,
)

_CHARACTER_KINDS = (
    "small_letters",
    "capitals",
    "digits",
    "spaces",
    "line_ends",
    "stops",
    "punctuation",
    "symbols",
)
(
    _SMALL,
    _CAPITAL,
    _DIGIT,
    _SPACE,
    _LINE_END,
    _STOP,
    _PUNCTUATION,
    _SYMBOL,
    _CONTINUATION,
) = range(9)

# The first three features are log-scaled. The rest are ratios, square-root transformed to spread out small values.
STATISTICS = (
    "words",
    "characters_per_word",
    "words_per_line",
    *_CHARACTER_KINDS,
    "short_words",
    "commonest_word",
    "repeated_words",
    "repeated_word_triples",
    "doubled_words",
)


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _CAPITAL if character.isupper() else _SMALL
    if character.isspace():
        return _LINE_END if character == "\n" else _SPACE
    if character in ".?。":
        return _STOP
    if character in ",;:'\"()-’“”，、":
        return _PUNCTUATION
    return _DIGIT if character.isdigit() else _SYMBOL


def _count_character_kinds(texts: pa.Array) -> np.ndarray:
    data, offsets = to_utf8_bytes(texts)
    kinds = np.array(
        [_classify_character(chr(byte)) for byte in range(128)] + [_CONTINUATION] * 128,
        np.uint8,
    ).take(data)
    multibyte_idx, multibyte_kinds = classify_wide_characters(data, _classify_character)
    kinds[multibyte_idx] = multibyte_kinds
    bin_idx = (
        np.repeat(np.arange(len(texts)) * (_CONTINUATION + 1), np.diff(offsets)) + kinds
    )
    return np.bincount(bin_idx, minlength=len(texts) * (_CONTINUATION + 1)).reshape(
        len(texts), -1
    )[:, :_CONTINUATION]


def _count_repeats(
    text_idx: np.ndarray, hashes: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate count for its most frequent hash and its total duplicate count."""
    keys = np.sort(text_idx << 40 | (hashes >> 24).view(np.int64))
    run_offsets = find_run_offsets(keys)
    text_idx = keys[run_offsets[:-1]] >> 40
    repeats = np.diff(run_offsets) - 1
    max_repeats = np.zeros(texts, np.int64)
    np.maximum.at(max_repeats, text_idx, repeats)
    return max_repeats, np.bincount(text_idx, repeats, texts)


def _compute_statistics(texts: pa.Array) -> list[pa.Array]:
    kind_counts = _count_character_kinds(texts)
    words = Words(texts)
    hashes = words.hashes()
    text_idx = offsets_to_parent_indices(words.bounds)
    n_texts = len(texts)
    (bigram_text_idx, bigram_starts), (trigram_text_idx, trigram_starts) = (
        words.windows(2),
        words.windows(3),
    )
    char_counts = kind_counts.sum(axis=1)
    inv_word_counts = 1 / np.maximum(words.counts, 1)
    length_features = [
        words.counts,
        char_counts * inv_word_counts,
        words.counts / (kind_counts[:, _LINE_END] + 1),
    ]
    word_features = [
        np.bincount(text_idx, np.diff(words.starts) <= 4, n_texts),
        *_count_repeats(text_idx, hashes, n_texts),
        _count_repeats(
            trigram_text_idx, hash_ngrams(hashes, 3)[trigram_starts], n_texts
        )[1],
        np.bincount(
            bigram_text_idx, hashes[bigram_starts] == hashes[bigram_starts + 1], n_texts
        ),
    ]
    features = np.vstack(
        [
            np.log1p(length_features),
            np.sqrt(kind_counts.T / np.maximum(char_counts, 1)),
            np.sqrt(word_features * inv_word_counts),
        ]
    )
    return [pa.FixedSizeListArray.from_arrays(features.T.ravel(), len(STATISTICS))]


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``statistics``, an array of the ``STATISTICS`` features of ``text``. All are 0 for null or empty text."""
    return with_computed_columns(
        docs, _compute_statistics, "statistics array<double>", "text"
    )
