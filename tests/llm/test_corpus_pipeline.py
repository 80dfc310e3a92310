"""Test that each pipeline stage takes effect end to end and handles edge-case rows in isolation."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from slotdraw.sources.tables import create_local_df
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    library_tokenizer,
    edge_case_rows,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_same_rows

BENCHMARK_ITEM = generate_text(900, 18)


def with_all_columns(docs):
    """Add the remaining ``documents`` table columns, each with some nulls. Below ID 100, parity sets the language."""
    lang = F.expr(
        "CASE WHEN doc_id % 7 > 0 THEN IF(doc_id % 2 = 0 OR doc_id >= 100, 'north', 'south') END"
    )
    source = F.expr("nullif(string(doc_id % 3), '0')")
    return docs.withColumns(
        {"lang": lang, "source": source, "n_chars": F.length("text").cast("long")}
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    create_local_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_removes_injected_cases_and_packs_clean_documents_unchanged(spark, folder):
    clean = {
        doc_id: generate_text(doc_id, 1500, "south" if doc_id % 2 else "north") + "\n"
        for doc_id in range(30)
    }
    passage = " ".join(clean[2].split()[100:160])
    unique_text = generate_text(100, 50)
    injected = {
        100: None,
        101: "404",
        102: clean[0],
        103: clean[4] + "vor",
        104: f"{passage} {unique_text}",
        105: passage,
    }
    injected[106] = f"{generate_text(106, 40)} {BENCHMARK_ITEM}"
    with_all_columns(make_documents(spark, (clean | injected).items())).write.parquet(
        f"{folder}/documents.parquet"
    )
    tokens_by_doc = defaultdict(list)
    for segment in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        tokens_by_doc[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
    assert {
        doc_id: library_tokenizer().decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == clean | {104: unique_text}


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("language_id", {0, 1, 2, 3}),
        ("simhash_near_dedup", {1, 2, 9}),
        ("substring_dedup", set()),
        ("benchmark_decontamination", set()),
    ],
)
def test_stage_preserves_edge_case_rows_and_conflicting_columns(
    spark, folder, name, dropped
):
    conflicting_columns = (
        "score",
        "lang_pred",
        "fingerprint",
        "n_removed",
        "repeats",
        "contaminated",
        "item_id",
    )
    docs = with_extra_columns(
        with_all_columns(make_documents(spark, edge_case_rows())), *conflicting_columns
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert result.dtypes == docs.dtypes
    assert_same_rows(
        result,
        [row for index, row in enumerate(docs.collect()) if index not in dropped],
    )


@pytest.mark.parametrize(
    "learned", [["north"], ["north", "south"], list(SYLLABLES)], ids=len
)
def test_drops_texts_in_unknown_languages(spark, folder, learned):
    # Synthetic test sentences in Finnish, Polish and Chinese.
    unknown_texts = [
        "Tänään puhumme säästä ja kylmästä talvesta.",
        "Wczoraj poszliśmy razem do kina.",
        "今天天气很好",
    ]
    unknown_texts += [
        generate_text(100, 200, language)
        for language in SYLLABLES
        if language not in learned
    ]
    unknown_texts.append(f"{generate_text(101, 10)} {unknown_texts[0] * 20}")
    known_rows = [
        (generate_text(seed, 40, language), language)
        for language in learned
        for seed in range(40)
    ]
    known_rows += [
        (generate_text(seed, 12, language), None)
        for language in learned
        for seed in range(100, 120)
    ]
    known_rows.append((f"{generate_text(102, 200)} {unknown_texts[2] * 30}", None))
    docs = create_local_df(
        spark,
        known_rows + [(text, None) for text in unknown_texts],
        "text string, lang string",
    )
    assert_same_rows(
        corpus_pipeline.keep_known_languages(spark, docs, folder), known_rows
    )


def test_packing_includes_all_edge_case_rows(spark, folder):
    docs = with_extra_columns(
        with_all_columns(make_documents(spark, edge_case_rows())), "offset", "ids_crc32"
    )
    first_segments = corpus_pipeline.pack_into_sequences(spark, docs, folder).filter(
        "start = 0"
    )
    assert_same_rows(first_segments.select("doc_id"), docs.select("doc_id"))


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    with_all_columns(make_documents(spark, [])).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_local_df(spark, [], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
