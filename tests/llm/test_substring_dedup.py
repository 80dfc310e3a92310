"""Test substring deduplication against a reference that tracks every previously seen window."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotdraw.llm import queries, substring_dedup
from slotdraw.llm.substring_dedup import remove_repeated_passages
from slotdraw.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    by_sql,
    make_documents,
    edge_case_rows,
    generate_text,
    with_extra_columns,
    words_of,
)
from tests.support import assert_same_rows, assert_same_table


def reference_removed_positions(texts, window):
    """Yield the set of word positions to remove from each text."""
    seen = set()
    for words in map(words_of, texts):
        removed = set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        yield removed


def assert_matches_reference(spark, rows, window, **options):
    """Check deduplication against the reference and return the result. ``rows`` must be in corpus order."""
    distinct_rows = list(dict.fromkeys(rows))
    removed = dict(
        zip(
            distinct_rows,
            reference_removed_positions([text for _, text in distinct_rows], window),
        )
    )
    expected = [
        (
            row[0],
            len(words),
            len(removed[row]),
            [word for pos, word in enumerate(words) if pos not in removed[row]],
        )
        for row, words in ((row, words_of(row[1])) for row in rows)
    ]
    docs = with_extra_columns(make_documents(spark, rows[::-1]), "repeats", "n_words")
    actual = remove_repeated_passages(docs, window, **options).collect()
    assert_same_rows(
        [
            (row.doc_id, row.n_words, row.n_removed, words_of(row.text))
            for row in actual
        ],
        expected,
    )
    assert {row.doc for row in actual} <= {"extra"}
    return actual


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from("abc"), max_size=20).map(" ".join), max_size=5),
    st.integers(1, 5),
)
def test_automaton_repeated_spans_match_reference(texts, window):
    passages = [((index,), text.encode()) for index, text in enumerate(texts)]
    automaton = SuffixAutomaton.of(passages[::-1])
    spans_by_text = (automaton.repeated_spans(*passage, window) for passage in passages)
    assert [
        {pos for span in spans for pos in range(*span)} for spans in spans_by_text
    ] == list(reference_removed_positions(texts, window))


def make_duplicate_heavy_corpus():
    """Build a corpus of exact duplicates (a third), near duplicates, repetitive texts and one line in varied contexts."""
    rng = random.Random(0)
    original = generate_text(0, 80).split()
    shared_line = generate_text(1, 14)
    texts = [" ".join(original)] * 100 + [
        "tick tock " * 70,
        "tock tick " * 9 + "tock",
        generate_text(2, 25) * 3,
    ]
    for seed in range(10, 110):
        edited = [word if rng.random() < 0.97 else "edit" for word in original]
        line_with_context = (
            " ".join(rng.choices("xy", k=5)),
            shared_line,
            " ".join(rng.choices("xy", k=5)),
        )
        texts += [
            " ".join(edited[rng.randrange(20) :]),
            " ".join([generate_text(seed, 10), *line_with_context]),
        ]
    rng.shuffle(texts)
    return list(enumerate(texts, -5))


@pytest.mark.parametrize("window, broadcast_shards", [(20, 3), (20, 0), (3, 1000)])
def test_duplicate_heavy_corpus_matches_reference_with_and_without_broadcast(
    spark, monkeypatch, window, broadcast_shards
):
    monkeypatch.setattr(substring_dedup, "_STREAMED_PER_TASK", 2)
    assert_matches_reference(
        spark,
        make_duplicate_heavy_corpus(),
        window,
        shard_bytes=2000,
        broadcast_shards=broadcast_shards,
    )


def test_reference_passages_per_shard_stay_bounded_with_many_duplicates(spark):
    shared_line = generate_text(1, 30)
    docs = make_documents(
        spark,
        [
            (doc_id, f"{generate_text(doc_id + 2, 15)} {shared_line}")
            for doc_id in range(2000)
        ],
    )
    reference_counts = (
        substring_dedup._shard_passages(docs, 20, 2000)
        .filter("reference")
        .groupBy("shard")
        .count()
    )
    assert max(row["count"] for row in reference_counts.collect()) < 200


def test_handles_edge_case_rows_and_preserves_remaining_whitespace(spark):
    passage = generate_text(5, 20)
    long_text = edge_case_rows()[7][1]
    rows = [
        (1, f"{passage}\n\nend"),
        (2, f"  Title\n\n{passage.replace(' ', chr(9))}\nlast  line\n"),
    ]
    rows += [
        (3, passage.upper()),
        (4, passage.rpartition(" ")[0]),
        (5, long_text[-700:]),
        *edge_case_rows(),
    ]
    texts = {row.doc_id: row.text for row in assert_matches_reference(spark, rows, 20)}
    assert (texts[1], texts[2], texts[1000], texts[1002]) == (
        rows[0][1],
        "  Title\n\nlast  line\n",
        None,
        " \t\r\n",
    )


def test_empty_input_returns_no_rows(spark):
    assert assert_matches_reference(spark, [], 20) == []


def test_repeated_passages_match_sql_on_shared_documents(spark, shared):
    expected = by_sql(queries.REPEATED_PASSAGES_SQL, shared.folder, "documents")
    assert_same_table(queries.repeated_passages(spark, shared.folder), expected)


@pytest.mark.parametrize("kind", ["reposted page by page", "repeating itself"])
def test_automaton_input_size_stays_bounded_for_long_texts(spark, kind):
    book = generate_text(1, 60_000).split()
    shard_bytes = 16 << 10
    pages = [book[start : start + 300] for start in range(0, len(book), 300)]
    texts = [book, *pages] if kind == "reposted page by page" else [book[:7] * 8000]
    rows = list(enumerate(map(" ".join, texts)))
    references = substring_dedup._shard_passages(
        make_documents(spark, rows), 20, shard_bytes
    ).filter("reference")
    shard_sizes = (
        references.selectExpr("shard", "length(text) AS size")
        .groupBy("shard")
        .sum("size")
        .collect()
    )
    assert max(size for _, size in shard_sizes) < 6 * shard_bytes
    assert_matches_reference(spark, rows, 20, shard_bytes=shard_bytes)
