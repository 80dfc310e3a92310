"""Test batched word splitting against splitting each text individually."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from slotdraw.llm.texts import Words
from tests.llm.corpus import words_of

TEXT_FRAGMENTS = st.sampled_from(["a", "\0", "é", "abcdefgh", " ", " ", "\r\n", "\xa0"])


@settings(deadline=None, derandomize=True, max_examples=200)
@given(
    st.lists(st.none() | st.lists(TEXT_FRAGMENTS, max_size=30).map("".join), min_size=1)
)
def test_splits_words_and_hashes_them_consistently_without_collisions(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word.encode() for text in texts for word in words_of(text)]
    indices = np.arange(len(expected))
    hashes = words.hashes().tolist()
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert words.passages(indices, indices + 1) == expected
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))
