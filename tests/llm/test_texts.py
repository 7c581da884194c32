"""Test vectorised tokenisation, windowing and shingling against pure-Python references."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wattloom.llm.shingles import build_shingle_sets
from wattloom.llm.texts import Symbols, batch_slices

TEXTS = st.lists(
    st.text("aAbÉé1 \n\x0b\x00\xa0.😀", max_size=40), min_size=1, max_size=6
)
DETERMINISTIC_SETTINGS = settings(derandomize=True, database=None, deadline=None)


def assert_same_partition(hashes, values):
    assert len(hashes) == len(values)
    assert len(set(hashes)) == len(set(values)) == len(set(zip(hashes, values)))


@DETERMINISTIC_SETTINGS
@given(TEXTS)
def test_byte_token_hashes_match_iff_tokens_are_equal(texts):
    expected = [text.encode().lower().split() for text in texts]
    words = Symbols.of_bytes([text.encode() for text in texts]).words()
    assert words.counts.tolist() == list(map(len, expected))
    assert_same_partition(words.hashes.tolist(), sum(expected, []))


@DETERMINISTIC_SETTINGS
@given(TEXTS)
def test_character_tokenisation_ignores_case_and_punctuation(texts):
    expected = [re.findall(r"\w+", text.lower()) for text in texts]
    words = Symbols.of_characters([text.encode() for text in texts]).words()
    assert words.counts.tolist() == list(map(len, expected))
    assert_same_partition(words.hashes.tolist(), sum(expected, []))


@DETERMINISTIC_SETTINGS
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_intersections_match_reference(texts, width):
    tokenised = [tuple(text.encode().lower().split()) for text in texts]
    expected_sets = [
        {
            words[start : start + width]
            for start in range(max(len(words) - width + 1, 1))
        }
        - {()}
        for words in tokenised
    ]
    shingle_sets = build_shingle_sets([text.encode() for text in texts], width)
    assert [len(np.intersect1d(a, b)) for a in shingle_sets for b in shingle_sets] == [
        len(a & b) for a in expected_sets for b in expected_sets
    ]


def test_windows_cover_every_word_and_never_span_two_texts():
    words = Symbols.of_bytes([b"a b c d e f", b"", b"g h i j k"]).words()
    text_indices, word_indices = words.windows(3, 2)
    assert text_indices.tolist() == [0, 0, 0, 1, 2, 2]
    assert word_indices.tolist() == [
        [0, 1, 2],
        [2, 3, 4],
        [4, 5, -1],
        [-1, -1, -1],
        [6, 7, 8],
        [8, 9, 10],
    ]


def test_invalid_utf8_acts_as_word_separator():
    # The bytes are deliberately corrupted for the test.
    assert Symbols.of_characters(
        [b"ab\xff\xfecd", b"\xc3"]
    ).words().counts.tolist() == [2, 0]


def test_batch_slices_cover_each_row_exactly_once():
    texts = pa.array([b"x" * size for size in (10, 5000, 0, 10, 10, 900)])
    assert [
        row
        for batch_slice in batch_slices(texts, 1000)
        for row in range(6)[batch_slice]
    ] == list(range(6))
    assert len(batch_slices(texts, 1000)) == 3 and batch_slices(texts[:0]) == []
