"""Language identification with bit-sliced Bloom filters of character n-grams.

All languages share one table of cells, with one bit per language in each cell. The bitwise AND of an n-gram's cells is
a bitmask of the languages that contain it. A text is assigned the language with the most hits, after correcting for
each filter's false positive rate.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    col,
    desc,
    explode,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
)

from wattloom.llm.texts import (
    SPACE,
    Symbols,
    map_text_batches,
    mix64,
    ensure_min_partitions,
    make_text_udf,
)
from wattloom.workspace import scratch_scope, stage

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 256

# An n-gram's three cell indices are taken from three bit fields of its hash.
_CELL_BITS = 21
_CELL_SHIFTS = (0, 21, 42)
_CELL_MASK = (1 << _CELL_BITS) - 1

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters, ordered by amount of training text, largest first.

    Language ``i`` uses bit ``i % 8`` of every cell in ``slices[i // 8]``.
    """

    languages: tuple[str, ...]
    slices: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        fill_ratios = [
            np.bincount(cells, minlength=256) @ _BYTE_TO_BITS / len(cells)
            for cells in self.slices
        ]
        return np.ravel(fill_ratios)[: len(self.languages)] ** len(_CELL_SHIFTS)

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, the estimated share of the text's n-grams in that language.

        Ties go to the language with more training text. The result is ``und`` with score 0 if the text is null or has
        no letters, or if no languages were fitted.
        """
        fp_rates = self.false_positive_rates()
        labels = np.array([UNDETERMINED_LANGUAGE, *self.languages], object)

        def predict_batch(texts: list[bytes]) -> list[tuple[str, float]]:
            hits, ngram_counts = self.popcounts(texts)
            scores = np.clip(
                (hits / np.maximum(ngram_counts, 1)[:, None] - fp_rates)
                / np.maximum(1 - fp_rates, 1e-9),
                0,
                1,
            )
            scores = np.column_stack([np.where(ngram_counts > 0, -1.0, 0.0), scores])
            return list(
                zip(
                    labels[scores.argmax(axis=1)],
                    np.maximum(scores.max(axis=1), 0).tolist(),
                )
            )

        return make_text_udf(predict_batch, "struct<lang_pred: string, score: double>")(
            text
        )

    def popcounts(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of filter hits per text and language, and the total number of n-grams per text."""
        symbols = Symbols.of_characters(texts, str.isalpha)
        mask_histograms = np.zeros((len(self.slices), len(texts) * 256))
        totals = np.zeros(len(texts), np.int64)
        for positions, ngrams in _extract_ngrams(symbols):
            counts = np.diff(np.searchsorted(positions, symbols.offsets))
            bin_offsets = np.repeat(np.arange(len(texts)) * 256, counts)
            hashes = mix64(ngrams)
            probes = [
                ((hashes >> shift) & _CELL_MASK).view(np.int64)
                for shift in _CELL_SHIFTS
            ]
            for histogram, cells in zip(mask_histograms, self.slices):
                histogram += np.bincount(
                    bin_offsets + reduce(and_, map(cells.take, probes)),
                    minlength=len(histogram),
                )
            totals += counts
        hits = (
            mask_histograms.reshape(len(self.slices), len(texts), 256) @ _BYTE_TO_BITS
        )
        return (
            hits.transpose(1, 0, 2).reshape(len(texts), -1)[:, : len(self.languages)],
            totals,
        )


def fit_language_filters(
    docs: DataFrame, min_rate: float = 2e-6, min_share: float = 0.25
) -> LanguageFilters:
    """Fit the Bloom filters on the full ``text`` of each row, skipping rows with a null ``lang``.

    Real documents quote other languages, so inserting every observed n-gram would soon put all n-grams in all filters.
    An n-gram is added to a language only if its relative frequency there is at least ``min_rate``, and at least
    ``min_share`` of its highest relative frequency in any language. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` languages.
    """
    with scratch_scope():
        labelled = ensure_min_partitions(
            docs.select("doc_id", "text", "lang").dropna(subset="lang")
        )
        counts = map_text_batches(
            labelled.drop("doc_id"),
            _count_ngrams,
            "lang string, gram bigint, n bigint",
            1 << 21,
        )
        counts = stage(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
        totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
        lang_totals = totals.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
        if len(lang_totals) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values.")
        languages = [row["lang"] for row in lang_totals]
        slices = np.zeros((-(-len(languages) // 8), 1 << _CELL_BITS), np.uint8)
        if languages:
            lang_idx = (array_position(lit(languages), col("lang")) - 1).cast("int")
            rate = (
                col("n") / lit([float(row["total"]) for row in lang_totals])[lang_idx]
            )
            rates = counts.select(
                "gram", lang_idx.alias("language"), rate.alias("rate")
            ).where(col("rate") >= min_rate)
            rates_with_max = rates.withColumn(
                "highest", F.max("rate").over(Window.partitionBy("gram"))
            )
            cells = _build_cell_masks(
                rates_with_max.where(col("rate") >= min_share * col("highest"))
            ).toArrow()
            slices[cells["slice"].to_numpy(), cells["cell"].to_numpy()] = cells[
                "mask"
            ].to_numpy()
    return LanguageFilters(tuple(languages), slices)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row. Scoring uses only the full text and no shuffle."""
    texts = ensure_min_partitions(docs.select("doc_id", "text"))
    return texts.select("doc_id", filters.predict("text").alias("found")).select(
        "doc_id", "found.*"
    )


def _extract_ngrams(symbols: Symbols) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions and packed codes of all 2-, 3- and 4-grams, with each word padded by a space on each side."""
    lanes = np.ascontiguousarray(symbols.lanes)
    is_letter = symbols.codes != SPACE
    first, second, third = (is_letter[shift : shift + len(lanes)] for shift in range(3))
    for order, within_word in ((2, first | second), (3, second), (4, second & third)):
        positions = np.flatnonzero(within_word)
        yield positions, lanes.take(positions) & np.uint64((1 << 16 * order) - 1)


def _count_ngrams(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in parts:
        texts_by_lang = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts_by_lang.setdefault(lang, []).append(text)
        for lang, texts in texts_by_lang.items():
            for _, packed in _extract_ngrams(Symbols.of_characters(texts, str.isalpha)):
                ngrams, counts = np.unique(packed, return_counts=True)
                yield {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "gram": mix64(ngrams).view(np.int64),
                    "n": counts,
                }


def _build_cell_masks(ngrams: DataFrame) -> DataFrame:
    """Return the bitmask of each non-zero cell. The row count is bounded by the size of the filters in bytes."""
    cells = array(
        *(
            shiftrightunsigned("gram", shift).bitwiseAND(_CELL_MASK)
            for shift in _CELL_SHIFTS
        )
    )
    probes = ngrams.select("language", explode(cells).alias("cell"))
    mask = bit_or(expr("shiftleft(1, language % 8)"))
    return probes.groupBy(shiftright("language", 3).alias("slice"), "cell").agg(
        mask.alias("mask")
    )
