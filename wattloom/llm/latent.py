"""Latent semantic analysis of TF-IDF passages using randomised SVD (Halko, Martinsson and Tropp, 2011).

A passage is a 32-word window with binary term frequencies, weighted by passage-level IDF. The passage matrix is never
materialised: each task multiplies its rows by a tall-and-skinny matrix, and Spark sums the partial products.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from wattloom.llm.texts import Symbols, Words, map_text_batches
from wattloom.operators.tasks import merge_blocks

PASSAGE_WORDS = 32

# Words are hashed to term IDs of this many bits. Term ID 0 is reserved for padding.
TERM_BITS = 18

_OVERSAMPLING = 8
_PASSAGE_BATCH_SIZE = 512

# Partial sums are shuffled in chunks of this many values, and each chunk is pre-aggregated in this many groups.
_PART_NUMBERS, _ADDERS_PER_PART = 1 << 16, 32


def hashes_to_term_ids(hashes: np.ndarray) -> np.ndarray:
    return np.maximum(hashes >> (64 - TERM_BITS), 1).astype(np.int32)


@dataclass(frozen=True)
class Passages:
    """Each passage's text index, first word index and distinct term IDs (zero-padded)."""

    text: np.ndarray
    first_word: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, words: Words, stride: int = PASSAGE_WORDS) -> "Passages":
        text_idx, word_idx = words.windows(PASSAGE_WORDS, stride)
        terms = np.sort(
            np.append(hashes_to_term_ids(words.hashes), np.int32(0)).take(
                word_idx, mode="wrap"
            ),
            axis=1,
        )
        terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
        return cls(text_idx, word_idx[:, 0], terms)


@dataclass(frozen=True)
class LatentSpace:
    """``idf`` and ``rows`` map each term to its weight and its row in the orthonormal ``basis``. Row 0 is all zeros."""

    idf: np.ndarray
    rows: np.ndarray
    basis: np.ndarray

    def weights(self, terms: np.ndarray) -> np.ndarray:
        """Return each passage's L2-normalised TF-IDF weights. Out-of-vocabulary terms count towards the norm."""
        weights = self.idf.take(terms)
        return weights / np.maximum(
            np.linalg.norm(weights, axis=1, keepdims=True), 1e-9
        )

    def project(self, terms: np.ndarray) -> np.ndarray:
        """Project the normalised passage vectors into the latent space."""
        weighted_basis = (
            self.basis * np.append(np.float32(0), self.idf[self.rows > 0])[:, None]
        )
        basis_rows = np.sort(self.rows.take(terms), axis=1)
        latent = np.zeros((len(terms), weighted_basis.shape[1]), np.float32)
        for start in range(0, len(terms), _PASSAGE_BATCH_SIZE):
            batch = slice(start, start + _PASSAGE_BATCH_SIZE)
            for column in basis_rows[batch, basis_rows[batch].any(axis=0)].T:
                latent[batch] += weighted_basis.take(column, axis=0)
        latent /= np.maximum(
            np.linalg.norm(self.idf.take(terms), axis=1, keepdims=True), 1e-9
        )
        return latent

    def cosines(self, terms: np.ndarray, other_terms: np.ndarray) -> np.ndarray:
        """Return the exact row-wise TF-IDF cosine similarity between ``terms`` and ``other_terms``."""
        merged = np.sort(np.hstack([terms, other_terms]), axis=1)
        shared_idf = self.idf.take(merged[:, 1:] * (merged[:, 1:] == merged[:, :-1]))
        norms = np.linalg.norm(self.idf.take(terms), axis=1) * np.linalg.norm(
            self.idf.take(other_terms), axis=1
        )
        return (shared_idf**2).sum(axis=1) / np.maximum(norms, 1e-9)


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's passage-level IDF over all untruncated texts, and the total passage count."""

    def count_terms(words: Words, _: pa.RecordBatch) -> np.ndarray:
        terms = Passages.of(words).terms
        counts = np.bincount(terms.ravel(), minlength=1 << TERM_BITS)
        counts[0] = len(terms)
        return counts

    counts = _tree_sum(texts.select("text"), count_terms, (1 << TERM_BITS,))
    idf = np.log1p((counts[0] + 1) / (counts + 1)).astype(np.float32)
    idf[0] = 0
    return idf, int(counts[0])


def fit_latent_space(
    texts: DataFrame,
    idf: np.ndarray,
    terms: np.ndarray,
    rank: int,
    power_steps: int = 2,
    seed: int = 0,
) -> LatentSpace:
    """Compute the top right singular vectors of the passage matrix, restricted to the sorted vocabulary ``terms``.

    Each passage is weighted by its text's ``weight`` column. Makes ``power_steps + 1`` passes over ``texts``.
    """
    basis_rows = np.zeros(len(idf), np.int32)
    basis_rows[terms] = np.arange(1, len(terms) + 1)
    product = np.random.default_rng(seed).normal(
        size=(len(terms), rank + _OVERSAMPLING)
    )
    for _ in range(power_steps + 1):
        space = LatentSpace(
            idf,
            basis_rows,
            np.pad(np.linalg.qr(product).Q, ((1, 0), (0, 0))).astype(np.float32),
        )
        product = _multiply_by_gram_matrix(texts, space)[1:]
    eigenvectors = np.linalg.eigh(space.basis[1:].T @ product).eigenvectors[:, ::-1]
    return replace(
        space, basis=(space.basis @ eigenvectors[:, :rank]).astype(np.float32)
    )


def _multiply_by_gram_matrix(texts: DataFrame, space: LatentSpace) -> np.ndarray:
    """Compute A'WA times the basis, where A is the passage matrix and W holds the passage weights."""

    def multiply_batch(words: Words, batch: pa.RecordBatch) -> np.ndarray:
        passages = Passages.of(words)
        norms = np.maximum(np.linalg.norm(space.idf.take(passages.terms), axis=1), 1e-9)
        scales = (batch["weight"].to_numpy()[passages.text] / norms).astype(np.float32)
        latent = space.project(passages.terms) * scales[:, None]
        return _sum_by_basis_row(
            space.rows.take(passages.terms), latent, len(space.basis)
        )

    return (
        _tree_sum(texts, multiply_batch, space.basis.shape)
        * np.append(0, space.idf[space.rows > 0])[:, None]
    )


def _sum_by_basis_row(
    rows: np.ndarray, latent: np.ndarray, num_rows: int
) -> np.ndarray:
    """For each basis row except 0, sum the latent vectors of the passages that reference it in ``rows``.

    Basis rows are bucketed by passage count, and each bucket is zero-padded and summed in one vectorised operation.
    """
    positions = np.flatnonzero(rows)
    row_ids = rows.take(positions).astype(np.min_scalar_type(num_rows))
    passages = positions[row_ids.argsort(kind="stable")] // rows.shape[1]
    counts = np.bincount(row_ids, minlength=num_rows)
    starts = counts.cumsum() - counts
    padded = np.pad(latent, ((0, 1), (0, 0)))
    sums = np.zeros((num_rows, latent.shape[1]))
    bucket_ids = np.frexp(counts**2)[1]
    for bucket in (
        np.flatnonzero(bucket_ids == bucket_id)
        for bucket_id in np.unique(bucket_ids[counts > 0])
    ):
        offsets = np.arange(counts[bucket].max())[:, None]
        members = np.where(
            offsets < counts[bucket],
            passages.take(starts[bucket] + offsets, mode="clip"),
            len(latent),
        )
        sums[bucket] = padded.take(members, axis=0).sum(axis=0)
    return sums


def _tree_sum(
    texts: DataFrame,
    batch_fn: Callable[[Words, pa.RecordBatch], np.ndarray],
    shape: tuple,
) -> np.ndarray:
    """Sum the fixed-``shape`` results of ``batch_fn`` over all batches: per partition, then by tree aggregation."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        total = np.zeros(shape)
        for batch in batches:
            total += batch_fn(
                Symbols.of_characters(batch["text"].to_pylist()).words(), batch
            )
        if total.any():
            chunks = np.split(
                total.ravel(), range(_PART_NUMBERS, total.size, _PART_NUMBERS)
            )
            yield {"part": range(len(chunks)), "values": chunks}

    partial_sums = map_text_batches(
        texts, sum_partition, "part int, values array<double>"
    )
    salted = partial_sums.withColumn("block", spark_partition_id() % _ADDERS_PER_PART)
    merged = merge_blocks(
        salted,
        ["part"],
        lambda left, right: left | {"values": left["values"] + right["values"]},
    )
    values = (
        merged.toArrow().sort_by("part")["values"].combine_chunks().flatten().to_numpy()
    )
    return values.reshape(shape) if len(values) else np.zeros(shape)
