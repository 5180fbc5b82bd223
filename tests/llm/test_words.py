"""Batch hashing of words and windows against plain string handling."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings, strategies as st

from cambio.llm import words as W

PIECES = st.lists(st.sampled_from(["a", "B", "é", "字", " ", "\x1f", " ", "\n", "\t", "\x0b", "ab"]))
TEXTS = st.lists(st.one_of(st.none(), PIECES.map("".join)), max_size=6)


def plain(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@settings(max_examples=200, deadline=None)
@given(TEXTS, st.integers(1, 9))
def test_words_equal_exactly_when_their_hashes_do(texts, block):
    before, W.BLOCK_BYTES = W.BLOCK_BYTES, block
    try:
        hashes, first = W.hash_words(*W.text_bytes(pa.array(texts, pa.string())))
    finally:
        W.BLOCK_BYTES = before
    expected = [plain(t) for t in texts]
    assert list(np.diff(first)) == [len(x) for x in expected]
    flat = [w for x in expected for w in x]
    assert len({*zip(flat, hashes.tolist())}) == len(set(flat)) == len(set(hashes.tolist()))


def test_lower_case_touches_only_ascii_letters():
    texts = pa.array(["AbZ É abz é"])
    hashes, _ = W.hash_words(*W.text_bytes(texts), lower=True)
    assert hashes[0] == hashes[2] and hashes[1] != hashes[3]


def test_windows_depend_on_words_and_order_only():
    hashes, _ = W.hash_words(*W.text_bytes(pa.array(["a b c x a b c b a c"])))
    w = W.window_hashes(hashes, 3)
    assert w[0] == w[4] and len(set(w.tolist())) == 7
    assert len(W.window_hashes(hashes, 11)) == 0


def test_sliced_columns_keep_their_own_bytes():
    texts = pa.array(["zero", "one two", None, "three"]).slice(1, 3)
    hashes, first = W.hash_words(*W.text_bytes(texts))
    assert list(first) == [0, 2, 2, 3] and len(hashes) == 3
