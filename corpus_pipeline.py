"""Pipeline that turns raw documents into packed training sequences. Part of ``slotdraw.llm``.

Each stage takes the session, the previous stage's output and the input table directory. All but the last
preserve their input columns, so extra columns pass through regardless of name. Empty input gives empty output.
Handling of nulls, ties and duplicate rows is summarized on each stage and fully documented on its operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotdraw.llm.decontamination import flag_contamination
from slotdraw.llm.language_id import LanguageIdentifier
from slotdraw.llm.packing import pack_documents
from slotdraw.llm.queries import CONTEXT_TOKENS, read_corpus_table, with_ids_checksum
from slotdraw.llm.simhash import drop_near_duplicates
from slotdraw.llm.substring_dedup import remove_repeated_passages
from slotdraw.llm.texts import apply_preserving_columns
from slotdraw.sources.scratch import (
    keeping_only_result,
    releasing_shuffles,
    materialize,
)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on labeled rows and drop texts that are null, have no letters or match no language."""
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 20-word spans that already occur earlier in the corpus, and recompute ``n_chars``.

    A document is dropped if all its words are removed. Documents with null text or no words are kept unchanged.
    """

    def deduplicate_passages(df: DataFrame) -> DataFrame:
        return remove_repeated_passages(df, window=20).filter(
            "n_removed = 0 OR n_removed < n_words"
        )

    return apply_preserving_columns(docs, deduplicate_passages).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains at least half of a ``benchmark`` item. Null and empty texts are kept."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return apply_preserving_columns(
        docs, lambda df: flag_contamination(df, benchmark).filter("NOT contaminated")
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training sequence segments with their token ids. Every row yields at least its end token."""
    return with_ids_checksum(pack_documents(docs, CONTEXT_TOKENS))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory.

    A stage's intermediate scratch tables are deleted as soon as its result is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            with keeping_only_result(spark) as result:
                docs = materialize(stage(spark, docs, sf_dir), result)
    return docs
