"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotdraw.sources.scratch import BROADCAST_ROWS


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table that is unique on ``keys``, allowing Spark's skew join optimization.

    Adaptive query execution splits a skewed join only if it does not share its shuffle with an upstream or
    downstream aggregate. Adding a hash of the keys to the join key forces a separate shuffle without changing
    the result. A one-bit hash is enough, and adds negligible overhead to the compressed shuffle.
    """
    key_hash = F.expr(f"xxhash64({', '.join(keys)}) & 1")
    left, right = (side.withColumn("_key_hash", key_hash) for side in (rows, lookup))
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def bloom_prefilter(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Drop most unmatched rows without shuffling ``rows``, keeping every row that ``semi_join`` would keep.

    The keys of ``other`` are broadcast as a Bloom filter of at most ``BROADCAST_ROWS`` words, regardless of
    cardinality. The more keys share a word, the more false positives remain for the exact join to drop. With
    ``how="left_anti"`` the dropped rows are returned instead.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"pmod({key_hash} >> 18, {BROADCAST_ROWS})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(({key_hash} >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probe_rows = rows.withColumns({"_own_word": word_index, "_own_bits": bitmask})
    may_match = F.expr("_own_word = _word AND _own_bits & _bits = _own_bits")
    return probe_rows.join(F.broadcast(bloom_filter), may_match, how).drop(
        "_own_word", "_own_bits"
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key exists in ``other``. Null keys never match."""
    return lookup_join(rows, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key does not exist in ``other``. Null keys never match."""
    return lookup_join(rows, other.select(*keys).distinct(), keys, "left_anti")
