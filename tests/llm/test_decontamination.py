"""Test greedy string tiling and contamination flagging against a brute-force longest-match search."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotdraw.llm import decontamination, queries
from slotdraw.llm.decontamination import flag_contamination
from slotdraw.llm.tiling import greedy_tiles
from slotdraw.sources.tables import create_local_df
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_same_rows


def reference_tiles(pattern, text, min_match):
    pattern = [*pattern, None]
    text = [*text, None]
    tiles = []
    while True:
        best = (0, 0, 0)
        for pattern_start in range(len(pattern)):
            for text_start in range(len(text)):
                length = 0
                while (
                    pattern[pattern_start + length] is not None
                    and pattern[pattern_start + length] == text[text_start + length]
                ):
                    length += 1
                best = (pattern_start, text_start, length) if length > best[2] else best
        pattern_start, text_start, length = best
        if length < min_match:
            return tiles
        pattern[pattern_start : pattern_start + length] = text[
            text_start : text_start + length
        ] = [None] * length
        tiles.append(best)


def run_flag_contamination(spark, rows, items, **options):
    docs = with_extra_columns(
        make_documents(spark, rows), "coverage", "item_id", "seeds"
    )
    benchmark = with_extra_columns(
        create_local_df(spark, items, "item_id bigint, text string"), "words"
    )
    return flag_contamination(docs, benchmark, **options)


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    *[st.lists(st.sampled_from([0] * 6 + [-1, 2**63 - 1, None]), max_size=50)] * 2,
    st.integers(1, 5),
)
def test_karp_rabin_tiling_matches_reference(pattern, text, min_match):
    assert greedy_tiles(pattern, text, min_match) == reference_tiles(
        pattern, text, min_match
    )


@pytest.mark.parametrize("filter_bits", [64, 1 << 20])
def test_prefilter_and_common_seed_pruning_have_no_false_negatives(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    rng = random.Random(0)
    items = [
        ["which", "of", "these", "is", *rng.choices("abcd", k=rng.randint(2, 16))]
        for _ in range(12)
    ]
    texts = [
        ["which", "of", "these", "is"][: doc_id % 6] + rng.choices("abcdef", k=25)
        for doc_id in range(80)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        coverages = [
            sum(tile[2] for tile in reference_tiles(item, text, 3)) / len(item)
            for item in items
        ]
        count = sum(coverage >= 0.6 for coverage in coverages)
        expected.append(
            (
                doc_id,
                count,
                *(
                    (coverages.index(max(coverages)), max(coverages))
                    if count
                    else (None, 0)
                ),
            )
        )
    rows, items = (
        enumerate(map(" ".join, word_lists)) for word_lists in (texts, items)
    )
    result = run_flag_contamination(spark, rows, items, min_match=3, min_coverage=0.6)
    assert 10 < sum(row[1] > 0 for row in expected) < 70
    assert_same_rows(
        result.select("doc_id", "n_items", "item_id", "coverage"), expected
    )


def test_flags_perturbed_items_but_not_edge_case_rows(spark):
    words = ["straße", *generate_text(1, 23, "south").split()]
    item, (first, second, third) = " ".join(words), (
        " ".join(words[start : start + 8]) for start in (0, 8, 16)
    )
    contaminated_rows = [
        (1, f"{third} one two {first} three {second}"),
        (2, f"{generate_text(2, 150_000)} “{'!! '.join(words).upper()}”"),
        (None, " ".join(words[:12])),
    ]
    clean_rows = [
        (1, " ".join(words[:11])),
        (3, f"{first} and " * 9),
        (4, " ".join(reversed(words))),
        *edge_case_rows(),
    ]
    items = [(7, item), (5, item.title()), (None, item), (8, None), (9, ""), (10, "a")]
    result = run_flag_contamination(
        spark, [*contaminated_rows, contaminated_rows[0], *clean_rows], items
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.text) for row in result if not row.contaminated], clean_rows
    )
    reordered = (1, 5, 1, [(0, 10, 8), (8, 19, 8), (16, 0, 8)], "extra")
    assert_same_rows(
        [
            (row.doc_id, row.item_id, row.coverage, row.tiles, row.seeds)
            for row in result
            if row.contaminated
        ],
        [
            reordered,
            reordered,
            (2, 5, 1, [(0, 150_000, 24)], "extra"),
            (None, 5, 0.5, [(0, 0, 12)], "extra"),
        ],
    )


def test_tiles_only_matching_spans_when_document_quotes_entire_benchmark(
    spark, monkeypatch
):
    tiled_words = spark.sparkContext.accumulator(0)

    def greedy_tiles_spy(pattern, text, min_match):
        tiled_words.add(len(text))
        return greedy_tiles(pattern, text, min_match)

    monkeypatch.setattr(decontamination, "greedy_tiles", greedy_tiles_spy)
    items = [(item_id, generate_text(item_id, 30)) for item_id in range(400)]
    result = run_flag_contamination(
        spark,
        [(1, "\n".join(text for _, text in items)), (2, generate_text(-1, 500))],
        items,
    )
    assert_same_rows(
        result.select("doc_id", "n_items", "item_id"), [(1, 400, 0), (2, 0, None)]
    )
    assert 400 * 30 <= tiled_words.value < 2 * 400 * 30


def test_empty_tables(spark):
    assert run_flag_contamination(spark, [], [(1, generate_text(1, 9))]).collect() == []
    assert_same_rows(
        run_flag_contamination(spark, [(1, generate_text(1, 9))], []).select(
            "doc_id", "contaminated"
        ),
        [(1, False)],
    )


def test_flags_shared_documents_containing_benchmark_items(spark, shared):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.casefold()))

    items = [normalize(item["text"]) for item in shared.rows("benchmark")]
    expected = [
        (row["doc_id"], any(map(normalize(row["text"]).__contains__, items)))
        for row in shared.rows("documents")
    ]
    assert sum(is_contaminated for _, is_contaminated in expected) > 10
    assert_same_rows(
        queries.benchmark_overlaps(spark, shared.folder).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
