"""Detect text in languages outside the training set using byte n-gram coverage.

A classifier only ranks its training languages, so it can be confidently wrong about text in any other. Such
text has far more out-of-vocabulary byte n-grams than held-out text in a training language does.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slotdraw.llm.arrays import sizes_to_offsets, offsets_to_parent_indices, ranges
from slotdraw.llm.texts import to_utf8_bytes

_SPACE = ord(" ")
_NGRAM_BYTES = 4
# Texts are scored in equal-sized segments of at most this many n-grams.
_SEGMENT_NGRAMS = 128
# A segment is rejected if its n-gram coverage is below ``_TOLERANCE`` times this quantile of held-out coverage.
_HELD_OUT_QUANTILE = 0.05
_TOLERANCE = 0.8


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased within-word n-grams ending at each byte and word end, and the offsets of each text."""
    data, offsets = to_utf8_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{M} ]+", " "), b" "
    )
    ngrams = data.astype(np.uint32)
    in_word = np.ones(len(data), bool)
    for lag in range(1, _NGRAM_BYTES):
        in_word[lag:] &= data[:-lag] != _SPACE
        ngrams[lag:] |= (data[:-lag] * in_word[lag:]).astype(np.uint32) << 8 * lag
    is_blank = ngrams == _SPACE
    return ngrams[~is_blank], offsets - np.searchsorted(
        np.flatnonzero(is_blank), offsets
    )


class SpellingModel(NamedTuple):
    """The n-gram vocabulary of the training texts and the minimum coverage required for each language."""

    known: np.ndarray
    least_shares: dict[str, float]

    @classmethod
    def learn(cls, texts: pa.Array, languages: Iterable[str]) -> SpellingModel:
        """Fit the model, calibrating thresholds on leave-one-out coverage. Every text must contain a letter."""
        ngrams, offsets = _extract_ngrams(texts)
        ngrams_by_text = np.split(ngrams, offsets[1:-1])
        vocab, doc_freqs = np.unique(
            np.concatenate([np.unique(text_ngrams) for text_ngrams in ngrams_by_text]),
            return_counts=True,
        )
        coverages = defaultdict(list)
        for language, text_ngrams in zip(languages, ngrams_by_text):
            coverages[language].append(
                np.mean(doc_freqs[np.searchsorted(vocab, text_ngrams)] > 1)
            )
        return cls(
            vocab,
            {
                name: _TOLERANCE * np.quantile(values, _HELD_OUT_QUANTILE)
                for name, values in coverages.items()
            },
        )

    def familiar_part(self, texts: pa.Array, languages: Iterable[str]) -> np.ndarray:
        """Return the fraction of each text that meets its predicted language's threshold, or 0 if it has no letters."""
        ngrams, offsets = _extract_ngrams(texts)
        sizes = np.diff(offsets)
        n_segments = -(-sizes // _SEGMENT_NGRAMS)
        text_idx = offsets_to_parent_indices(sizes_to_offsets(n_segments))
        segment_offsets = np.append(
            offsets[text_idx]
            + ranges(0, n_segments) * sizes[text_idx] // n_segments[text_idx],
            len(ngrams),
        )
        in_vocab = pc.is_in(pa.array(ngrams), pa.array(self.known)).to_numpy(
            zero_copy_only=False
        )
        lengths = np.diff(segment_offsets)
        oov_counts = np.diff(
            np.searchsorted(np.flatnonzero(~in_vocab), segment_offsets)
        )
        thresholds = np.array(
            [self.least_shares.get(language, 1.0) for language in languages]
        )
        meets_threshold = lengths - oov_counts >= thresholds[text_idx] * lengths
        return np.bincount(
            text_idx, lengths * meets_threshold, len(texts)
        ) / np.maximum(sizes, 1)
