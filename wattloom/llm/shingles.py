"""Word shingling and MinHash for documents. Each shingle is hashed to a 64-bit token."""

from collections.abc import Sequence

import numpy as np

from wattloom.functions.hashing import GOLDEN_GAMMA, mix64
from wattloom.llm.texts import Symbols, distinct

_BAND_ANCHORS = np.arange(4, dtype=np.uint64) << 62


def build_shingle_sets(texts: Sequence[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle tokens of each text.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``shingle_size`` words
    yields a single shingle of all its words, and a text with no words yields none.
    """
    words = Symbols.of_bytes(texts).words()
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], shingle_size), 0)
    tokens = np.zeros(len(padded) - shingle_size, np.uint64)
    for shift in range(shingle_size):
        tokens *= GOLDEN_GAMMA
        tokens += padded[shift : shift + len(tokens)]
    tokens = mix64(tokens)
    starts = words.offsets[:-1] + np.arange(len(texts)) * shingle_size
    stops = starts + np.minimum(
        words.counts, np.maximum(words.counts - shingle_size + 1, 1)
    )
    return [
        distinct(tokens[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]


def minhash_bands(tokens: np.ndarray) -> np.ndarray:
    """Return four MinHash bands, each from the two tokens after a fixed anchor. Similar sets tend to share a band."""
    if not len(tokens):
        return np.zeros(len(_BAND_ANCHORS), np.int64)
    first_idx = tokens.searchsorted(_BAND_ANCHORS)
    return (
        tokens.take(first_idx, mode="wrap")
        + tokens.take(first_idx + 1, mode="wrap")
        + _BAND_ANCHORS
    ).view(np.int64)
