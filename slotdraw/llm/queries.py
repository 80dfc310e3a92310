"""Queries that run the corpus operators with production settings on the full tables in a data directory.

The directory contains ``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels`` as ``<name>.parquet``.
Queries that can be expressed in DuckDB SQL are followed by a reference query for validating results on small inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotdraw.llm.decontamination import flag_contamination
from slotdraw.llm.html_extraction import extract_main_text
from slotdraw.llm.language_id import LanguageIdentifier
from slotdraw.llm.packing import pack_documents
from slotdraw.llm.quality import QualityModel
from slotdraw.llm.simhash import near_duplicate_groups
from slotdraw.llm.substring_dedup import remove_repeated_passages
from slotdraw.llm.text_statistics import with_statistics
from slotdraw.llm.tokenization import count_tokens
from slotdraw.llm.top_k_search import quantize, search_top_k
from slotdraw.llm.url_filter import ALLOW, BLOCK, Rule, TemplateTree
from slotdraw.operators.joins import lookup_join
from slotdraw.sources.scratch import materialize

CONTEXT_TOKENS = 1024
QUALITY_THRESHOLD = 0.3
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
# A page is thin if its main text is shorter than this length, and junk if its symbol ratio exceeds this threshold.
THIN_PAGE_CHARACTERS = 100
JUNK_SYMBOL_SHARE = 0.08


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels must not be used in training. Includes null ids."""
    return F.expr("coalesce(crc32(binary(string(doc_id))) % 5 = 0, true)")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts_df = count_tokens(read_corpus_table(spark, data_dir, "documents"))
    return counts_df.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def with_ids_checksum(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so packed pieces can be verified without reading their ``ids``."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return a manifest of piece locations and checksums."""
    pieces = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), CONTEXT_TOKENS
    )
    return with_ids_checksum(pieces).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out()
    )
    identifier = LanguageIdentifier.fit(docs.filter("NOT held_out"))
    return identifier.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return each document's word counts and a digest of its remaining words."""
    deduplicated_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x09-\x0D]\s*| \s+", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS size
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    SELECT *, size = 20 AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS repeated
    FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by quantised inner product for each vector whose id is divisible by 20."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return search_top_k(vectors.filter("vec_id % 20 = 0"), vectors)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS terms
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.terms, c.terms)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 20 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to the page labels for its URL template.

    A page that matches no rule is labelled bad if its main text is thin or junk, and is unlabelled if it has no HTML.
    """
    pages = extract_main_text(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    symbol_count = F.regexp_count("text", F.lit(r"[!#$%&*+<=>@^_|~]"))
    is_low_quality = (F.col("n_chars") < THIN_PAGE_CHARACTERS) | (
        symbol_count > JUNK_SYMBOL_SHARE * F.col("n_chars")
    )
    labelled_df = materialize(
        pages.select(
            "page_id",
            "url",
            F.when(F.col("html").isNotNull(), is_low_quality).alias("bad"),
        )
    )
    verdicts_df = TemplateTree().judge(labelled_df, URL_RULES)
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the matched item and its coverage."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark).select(
        "doc_id", "contaminated", "coverage", "n_items", "item_id"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality with a model fitted on the training split's labels.

    Documents with conflicting labels are treated as unlabelled.
    """
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    features_df = materialize(with_statistics(docs).select("doc_id", "statistics"))
    train_labels = (
        labels.filter(~held_out())
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    scored_df = QualityModel.fit(
        lookup_join(features_df, train_labels, ["doc_id"], "left")
    ).score(features_df)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return clusters.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )
