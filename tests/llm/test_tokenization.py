"""Test the transducer against the tokenizer library, using the same vocabulary file."""

from os import environ

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotdraw.llm import queries, tokenization, transducer
from slotdraw.llm.tokenization import Tokenizer, compose_prefixes, count_tokens
from tests.llm.corpus import (
    make_documents,
    library_ids,
    edge_case_rows,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_same_rows

# Fragments that exercise edge cases in the split pattern or the BPE merges.
EDGE_CASE_FRAGMENTS = [
    *"' 's 't 're 'll 'S r e l d a 1 ٣ ! - = é 語 😀".split(),
    "  ",
    *" \n\t\xa0\u2003\x1c\0",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|endof", "the", "ing", "aaaa", "----"]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
    ).map("".join),
    min_size=1,
)


@pytest.fixture(scope="module", params=[1, 7])
def tokenizer(spark, request):
    """Return a tokenizer with chunks so short that most speculative entry states are wrong."""
    return Tokenizer(spark, chunk_bytes=request.param)


def assert_matches_reference(tokenizer, texts):
    token_ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    expected = [library_ids(text) for text in texts]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected
    assert tokenizer.count(pa.array(texts, pa.string())).tolist() == list(
        map(len, expected)
    )


@settings(deadline=None, max_examples=80, derandomize=True)
@given(TEXTS)
def test_ids_and_counts_match_library_regardless_of_chunk_boundaries(tokenizer, texts):
    assert_matches_reference(tokenizer, texts)


def test_encodes_repeated_runs_where_state_depends_on_start_offset(tokenizer):
    assert_matches_reference(
        tokenizer,
        [
            prefix + unit * 150
            for prefix in ("", "x", " ")
            for unit in ("a", "-", "0", " ", "ab", "é")
        ],
    )


def test_preserves_state_across_scans_and_transition_table_overflow(
    tokenizer, monkeypatch
):
    monkeypatch.setattr(tokenization, "_CHUNKS_PER_SCAN", 13)
    monkeypatch.setattr(transducer, "_MAX_TRANSITIONS", 50)
    assert_matches_reference(
        tokenizer, [generate_text(1, 40), None, generate_text(2, 10, "east")]
    )


def test_prefix_scan_matches_sequential_composition():
    rng = np.random.default_rng(0)
    exit_states = rng.integers(5, size=(37, 5))
    counts = rng.integers(9, size=(37, 5))
    prefix_states, prefix_counts = compose_prefixes(exit_states, counts)
    states, totals = np.arange(5), 0
    for chunk in range(37):
        states, totals = exit_states[chunk, states], totals + counts[chunk, states]
        assert (prefix_states[chunk] == states).all() and (
            prefix_counts[chunk] == totals
        ).all()


def test_count_tokens_handles_edge_case_rows_and_overwrites_conflicting_columns(spark):
    counts_df = count_tokens(
        with_extra_columns(
            make_documents(spark, edge_case_rows()), "N_TOKENS", "n_bytes"
        )
    )
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)), "extra")
        for doc_id, text in edge_case_rows()
    ]
    assert_same_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "`a.b`"), expected
    )
    assert count_tokens(make_documents(spark, [])).collect() == []


def test_token_counts_match_library_on_shared_documents(spark, shared):
    texts = {row["doc_id"]: row["text"] for row in shared.rows("documents")}
    sizes = [
        (doc_id, len(text.encode()), len(library_ids(text)))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        queries.token_counts(spark, shared.folder),
        [(*row, row[2] > 1024) for row in sizes],
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        transducer.read_vocabulary(f"{environ['TOKENIZER_DIR']}/word_bpe_49k.json")
