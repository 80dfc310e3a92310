"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample and has a few thousand weights, which are serialized with each task.
Inference covers the full text in fixed-length windows, in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotdraw.llm import byte_cnn
from slotdraw.llm.arrays import pad_to_rows, offsets_to_parent_indices
from slotdraw.llm.spelling import SpellingModel
from slotdraw.llm.texts import (
    apply_preserving_columns,
    to_utf8_bytes,
    with_computed_columns,
)
from slotdraw.operators.joins import lookup_join
from slotdraw.sources.scratch import broadcast_if_small, materialize_with_metrics

UNDETERMINED = "und"
WINDOW_BYTES = 128
EXCERPT_CHARACTERS = 500
_LETTER = r"\p{L}"


def _extract_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the padded byte windows of the lowercased texts and the index of each window's source text."""
    windows, offsets = pad_to_rows(
        *to_utf8_bytes(pc.utf8_lower(texts)), WINDOW_BYTES, byte_cnn.PADDING
    )
    return windows, offsets_to_parent_indices(offsets)


def _predict(
    languages: list[str], network: byte_cnn.ByteCnn | None, texts: pa.Array
) -> tuple:
    if network is None:
        return (
            np.full(len(texts), UNDETERMINED),
            np.zeros(len(texts)),
            np.zeros(len(texts)),
        )
    windows, text_indices = _extract_windows(texts)
    has_letter = pc.fill_null(pc.match_substring_regex(texts, _LETTER), False).to_numpy(
        zero_copy_only=False
    )
    window_sizes = (windows != byte_cnn.PADDING).sum(axis=1)
    weights = (
        window_sizes
        / np.bincount(text_indices, window_sizes)[text_indices]
        * has_letter[text_indices]
    )
    weighted_probs = np.exp(network.log_probabilities(windows)) * weights[:, None]
    scores = np.zeros((len(texts), len(languages)))
    np.add.at(scores, text_indices, weighted_probs)
    predictions = np.where(
        has_letter, np.array(languages)[scores.argmax(axis=1)], UNDETERMINED
    )
    return predictions, *np.minimum(
        [
            scores.max(axis=1),
            np.bincount(text_indices, weighted_probs.max(axis=1), len(texts)),
        ],
        1,
    )


def _predict_with_spelling_check(
    languages: list[str],
    network: byte_cnn.ByteCnn,
    spelling: SpellingModel,
    texts: pa.Array,
) -> tuple:
    predictions, _, confidence = _predict(languages, network, texts)
    return predictions, np.minimum(
        confidence, spelling.familiar_part(texts, predictions)
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier: sorted language labels, the trained network and its training excerpts."""

    languages: list[str]
    network: byte_cnn.ByteCnn | None
    excerpts: pa.RecordBatch | None

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        sample_size: int = 10_000,
        steps: int = 1000,
        filters_per_width: int = byte_cnn.FILTERS_PER_WIDTH,
    ) -> LanguageIdentifier:
        """Train on the ``text`` and ``lang`` columns, ignoring rows with a null language or no letters.

        Samples at most ``sample_size`` distinct texts, balanced across languages, and takes an excerpt of
        ``EXCERPT_CHARACTERS`` from each. Both steps use the text's hash, so they are independent of row order.
        """
        train_df = labelled_df.select("lang", "text").filter("lang IS NOT NULL")
        lang_counts, metrics = materialize_with_metrics(
            train_df.groupBy("lang").count()
        )
        start_expr = f"1 + int(pmod(xxhash64(text, 1), greatest(length(text) - {EXCERPT_CHARACTERS} + 1, 1)))"
        sample = (
            lookup_join(
                train_df, broadcast_if_small(lang_counts, metrics["rows"]), ["lang"]
            )
            .withColumn("draw", (F.xxhash64("text") / 2.0**64 + 0.5) * F.col("count"))
            .filter(
                (F.col("draw") * metrics["rows"] <= sample_size)
                & F.col("text").rlike(_LETTER)
            )
            .selectExpr(
                "draw",
                "lang",
                f"substring(text, {start_expr}, {EXCERPT_CHARACTERS}) AS text",
            )
            .distinct()
            .orderBy("draw", "lang", "text")
            .take(sample_size)
        )
        if not sample:
            return cls([], None, None)
        languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
        excerpts = pa.record_batch(
            {name: [row[name] for row in sample] for name in ("text", "lang")}
        )
        windows, excerpt_indices = _extract_windows(excerpts["text"])
        return cls(
            languages.tolist(),
            byte_cnn.train(windows, labels[excerpt_indices], steps, filters_per_width),
            excerpts,
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``confidence`` columns, computed from ``text`` only.

        Window probabilities are averaged, weighted by byte count, so ``score`` is the fraction of the text written
        in ``lang_pred``. Ties go to the first language in sort order. ``confidence`` averages each window's highest
        probability, so it stays high for a mix of known languages.

        Texts that are null or have no letters get ``und`` with both values set to 0, as do all texts if the model
        had no training data. All rows are preserved, including duplicates. Existing columns with the same names as
        the outputs are overwritten; other columns are unchanged.
        """
        predict = partial(_predict, self.languages, self.network)
        return with_computed_columns(
            docs, predict, "lang_pred string, score double, confidence double", "text"
        )

    def keep_identified(
        self, docs: DataFrame, min_confidence: float = 0.5, wanted: Collection[str] = ()
    ) -> DataFrame:
        """Filter to confidently identified rows whose dominant language is in ``wanted`` (default: any known one).

        Both ``confidence`` and the fraction of the text whose spelling matches the training excerpts must be at
        least ``min_confidence``. The spelling check rejects unseen languages, on which the network can be
        overconfident. Rows are returned unchanged.

        If the model had no training data, it has no basis for rejection and only drops texts without letters.
        """
        if not self.languages:
            return docs.filter(F.col("text").rlike(_LETTER))
        is_accepted = F.col("lang_pred").isin(*(wanted or self.languages)) & (
            F.col("confidence") >= min_confidence
        )
        spelling = SpellingModel.learn(
            self.excerpts["text"], self.excerpts["lang"].to_pylist()
        )
        predict = partial(
            _predict_with_spelling_check, self.languages, self.network, spelling
        )
        schema = "lang_pred string, confidence double"
        return apply_preserving_columns(
            docs,
            lambda df: with_computed_columns(df, predict, schema, "text").filter(
                is_accepted
            ),
        )
