"""Benchmark decontamination by latent semantic retrieval.

Documents are split into overlapping passages, which are projected into a latent space and compared with the benchmark
passages. Candidates are then verified at the word level. A long common subsequence indicates a copy, and a shorter one
combined with the item's answer indicates a paraphrase. A local match as long as a passage indicates an excerpt,
regardless of item length. The benchmark is searched in blocks of bounded size, each with its own latent space fitted
on that block and the full corpus. Documents are never shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    regexp_count,
    sort_array,
    xxhash64,
)

from wattloom.llm.columns import row_key, text_or_empty, row_struct
from wattloom.llm.latent import (
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    fit_latent_space,
    compute_idf,
    hashes_to_term_ids,
)
from wattloom.llm.texts import (
    Symbols,
    Words,
    distinct,
    map_text_batches,
    ensure_min_partitions,
)
from wattloom.operators.joins import broadcast_if_small
from wattloom.sources.tables import empty_table
from wattloom.workspace import stage

_STRIDE = PASSAGE_WORDS // 2
_SCORE_BATCH_SIZE = 1 << 18

# Minimum number of words in a match. Shorter items must match in full.
_MIN_MATCHED_WORDS = 8


@dataclass(frozen=True)
class RetrievalConfig:
    """Settings for retrieving and verifying benchmark leaks.

    Each latent space has ``rank`` dimensions. It is fitted on a benchmark block of about ``block_bytes`` and on all
    corpus passages, whose combined weight equals that of the block. A passage is a candidate if its cosine similarity
    is at least ``min_cosine``; the threshold is lower for short items.

    An item has leaked if ``copy_share`` of its words match in order, if ``paraphrase_share`` match in order and
    ``answer_share`` of its IDF-weighted answer appears nearby, or if ``excerpt_words`` match in order around a single
    passage. Items with fewer than ``min_item_words`` words are skipped, as they are indistinguishable from ordinary
    text.
    """

    rank: int = 96
    block_bytes: int = 250_000
    min_cosine: float = 0.35
    copy_share: float = 0.7
    paraphrase_share: float = 0.4
    answer_share: float = 0.7
    min_item_words: int = 5
    excerpt_words: int = PASSAGE_WORDS


@dataclass(frozen=True)
class BenchmarkIndex:
    """Search index for one benchmark block: tokenised items and answers, and a latent query vector per passage."""

    retrieval: RetrievalConfig
    space: LatentSpace
    item_ids: list
    words: Words
    answers: list[np.ndarray]
    passages: Passages
    queries: np.ndarray

    @classmethod
    def of(
        cls, items: pa.Table, space: LatentSpace, config: RetrievalConfig
    ) -> "BenchmarkIndex":
        """Build an index from ``items``. If an item has no answer, the last quarter of its text is used instead."""
        words, answer_words = (
            Symbols.of_characters(items[name].to_pylist()).words()
            for name in ("text", "answer")
        )
        answers = [
            answer if len(answer) else item_words[-max(len(item_words) // 4, 3) :]
            for item_words, answer in zip(
                *(
                    np.split(tokens.hashes, tokens.offsets[1:-1])
                    for tokens in (words, answer_words)
                )
            )
        ]
        passages = Passages.of(words, _STRIDE)
        latent = space.project(passages.terms)
        # Rescale each query to offset the norm lost in projection, so that its own passage has a cosine of 1.
        queries = latent / np.maximum((latent**2).sum(axis=1, keepdims=True), 1e-6)
        return cls(
            config,
            space,
            items["item_id"].to_pylist(),
            words,
            answers,
            passages,
            queries,
        )

    @property
    def min_cosines(self) -> np.ndarray:
        """Per-query cosine thresholds, reduced for short queries because even their exact copies score lower."""
        fill_ratio = np.count_nonzero(self.passages.terms, axis=1) / PASSAGE_WORDS
        return (
            self.retrieval.min_cosine
            * np.sqrt(np.maximum(fill_ratio, 1 / PASSAGE_WORDS))
        ).astype(np.float32)

    def candidates(self, passages: Passages) -> tuple[np.ndarray, ...]:
        """Return passage indices, query indices and exact cosines for pairs that pass the latent and exact filters."""
        latent = self.space.project(passages.terms)
        thresholds = self.min_cosines
        matches = []
        queries = np.ascontiguousarray((self.queries / thresholds[:, None]).T)
        batch_size = max(_SCORE_BATCH_SIZE // len(thresholds), 1)
        for start in range(0, len(latent), batch_size):
            passage_idx, query_idx = np.divmod(
                np.flatnonzero(latent[start : start + batch_size] @ queries >= 0.9),
                len(thresholds),
            )
            cosines = self.space.cosines(
                passages.terms[passage_idx + start], self.passages.terms[query_idx]
            )
            matches.append(
                [
                    values[cosines >= thresholds[query_idx]]
                    for values in (passage_idx + start, query_idx, cosines)
                ]
            )
        return tuple(map(np.concatenate, zip(*matches)))

    def leaks(
        self, texts: Sequence[bytes]
    ) -> dict[tuple[int, int], tuple[float, float, float]]:
        """Map the ``(text index, item index)`` of each leak to its cosine, LCS share and answer share."""
        words = Symbols.of_characters(texts).words()
        passages = Passages.of(words, _STRIDE)
        matches, excerpts = {}, {}
        for passage_idx, query_idx, cosine in sorted(
            zip(*self.candidates(passages)), key=lambda candidate: -candidate[2]
        ):
            text_idx = int(passages.text[passage_idx])
            item_idx = int(self.passages.text[query_idx])
            if (text_idx, item_idx) not in matches:
                text_words = words.hashes[
                    words.offsets[text_idx] : words.offsets[text_idx + 1]
                ]
                item_offset = (
                    self.passages.first_word[query_idx] - self.words.offsets[item_idx]
                )
                text_offset = passages.first_word[passage_idx] - words.offsets[text_idx]
                leaked, *shares = self._verify(
                    item_idx, text_words, text_offset - item_offset
                )
                if leaked:
                    matches[text_idx, item_idx] = (float(cosine), *shares)
                elif (text_idx, item_idx) not in excerpts and self._is_excerpt(
                    item_idx, text_words, item_offset, text_offset
                ):
                    # Keep searching, since the text may contain the full item elsewhere.
                    excerpts[text_idx, item_idx] = (float(cosine), *shares)
        return excerpts | matches

    def _words_of(self, item_idx: int) -> np.ndarray:
        return self.words.hashes[
            self.words.offsets[item_idx] : self.words.offsets[item_idx + 1]
        ]

    def _is_excerpt(
        self, item_idx: int, text_words: np.ndarray, item_offset: int, text_offset: int
    ) -> bool:
        """Check for an excerpt only around the two passages; over a long item, common words alone could match."""
        margin = self.retrieval.excerpt_words // 2
        sides = (self._words_of(item_idx), item_offset), (text_words, text_offset)
        windows = (
            words[max(offset - margin, 0) : offset + PASSAGE_WORDS + margin].tolist()
            for words, offset in sides
        )
        return lcs_length(*windows) >= self.retrieval.excerpt_words

    def _verify(
        self, item_idx: int, text_words: np.ndarray, start: int
    ) -> tuple[bool, float, float]:
        """Verify a candidate on the window near ``start``, 1.5x the item's length, with the most IDF-weighted hits."""
        item_words = self._words_of(item_idx)
        answer = self.answers[item_idx]
        window_size = len(item_words) * 3 // 2
        margin = PASSAGE_WORDS + len(item_words) // 4
        region = text_words[
            max(start - margin, 0) : start + window_size + margin + len(answer)
        ]
        weights = self.space.idf[hashes_to_term_ids(region)] * np.isin(
            region, item_words
        )
        best_start = np.convolve(
            weights, np.ones(min(window_size, len(region))), "valid"
        ).argmax()
        num_matched = lcs_length(
            item_words.tolist(), region[best_start : best_start + window_size].tolist()
        )
        lcs_share = num_matched / len(item_words)
        answer_share = float(
            np.average(
                np.isin(answer, region),
                weights=self.space.idf[hashes_to_term_ids(answer)],
            )
        )
        config = self.retrieval
        leaked = lcs_share >= config.copy_share or (
            lcs_share >= config.paraphrase_share and answer_share >= config.answer_share
        )
        return (
            leaked and num_matched >= min(len(item_words), _MIN_MATCHED_WORDS),
            lcs_share,
            answer_share,
        )


def lcs_length(first: Sequence, second: Sequence) -> int:
    """Return the longest common subsequence length, computed bit-parallel with one bit per element of ``first``."""
    position_masks = {}
    for position, element in enumerate(first):
        position_masks[element] = position_masks.get(element, 0) | 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for element in second:
        matches = unmatched & position_masks.get(element, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(first) - unmatched.bit_count()


def build_benchmark_indexes(
    docs: DataFrame, benchmark: DataFrame, config: RetrievalConfig
) -> Iterator[BenchmarkIndex]:
    """Yield one index per benchmark block. IDF weights and latent spaces are fitted using all documents."""
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.where(
        regexp_count("text", lit(r"[\p{L}\p{N}]+")) >= config.min_item_words
    )
    items = items.select(
        "item_id", "text", text_or_empty(answer.cast("string")).alias("answer")
    )
    total_bytes = items.agg(
        F.sum(octet_length("text") + octet_length("answer"))
    ).first()[0]
    if not total_bytes:
        return
    idf, num_corpus_passages = compute_idf(docs)
    num_blocks = -(-total_bytes // config.block_bytes)
    for block_idx in range(num_blocks):
        block = items.where(
            pmod(xxhash64("item_id", "text"), num_blocks) == block_idx
        ).distinct()
        table = block.withColumns(
            {name: col(name).cast("binary") for name in ("text", "answer")}
        ).toArrow()
        if table.num_rows:
            terms = Passages.of(
                Symbols.of_characters(table["text"].to_pylist()).words()
            ).terms
            background = docs.select(
                "text", lit(len(terms) / max(num_corpus_passages, 1)).alias("weight")
            )
            texts = background.union(block.select("text", lit(1.0)))
            space = fit_latent_space(
                texts, idf, distinct(terms[terms > 0]), config.rank
            )
            yield BenchmarkIndex.of(table, space, config)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: RetrievalConfig = RetrievalConfig()
) -> DataFrame:
    """Return ``row_key``, ``item_id``, ``cosine``, ``lcs_share`` and ``answer_share`` for each item found in a row.

    ``benchmark`` needs ``item_id`` and ``text`` columns; ``answer`` is optional. Matching ignores case and punctuation.
    """
    texts = ensure_min_partitions(docs.select("doc_id", "text"))
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"row_key bigint, item_id {item_type}, cosine double, lcs_share double, answer_share double"
    block_leaks = (
        stage(_search_index(texts, index, schema))
        for index in build_benchmark_indexes(texts, benchmark, config)
    )
    return reduce(DataFrame.union, block_leaks, empty_table(docs.sparkSession, schema))


def report_contamination(
    docs: DataFrame, benchmark: DataFrame, config: RetrievalConfig = RetrievalConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the sorted ``item_ids`` and the maximum ``lcs_share`` for each row.

    Null and empty texts are never contaminated, nor is any text if the benchmark has no usable items. Duplicate items
    are listed once. An item with a null id marks the row as contaminated but is omitted from ``item_ids``.
    """
    agg_exprs = sort_array(collect_set("item_id")).alias("item_ids"), F.max(
        "lcs_share"
    ).alias("lcs_share")
    leaks = find_leaks(docs, benchmark, config).groupBy("row_key").agg(*agg_exprs)
    joined = docs.select("doc_id", row_key()).join(leaks, "row_key", "left")
    return joined.select(
        "doc_id",
        col("lcs_share").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("lcs_share", lit(0.0)).alias("lcs_share"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: RetrievalConfig = RetrievalConfig()
) -> DataFrame:
    """Drop documents that contain a leaked benchmark item."""
    contaminated_keys = broadcast_if_small(
        find_leaks(docs, benchmark, config).select("row_key")
    )
    rows = docs.select(row_key(), row_struct(docs))
    return rows.join(contaminated_keys, "row_key", "anti").select("row.*")


def _search_index(texts: DataFrame, index: BenchmarkIndex, schema: str) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            if leaks := index.leaks(batch["text"].to_pylist()):
                yield {
                    "row_key": batch["row_key"].take(
                        [text_idx for text_idx, _ in leaks]
                    ),
                    "item_id": [index.item_ids[item_idx] for _, item_idx in leaks],
                    **dict(
                        zip(
                            ("cosine", "lcs_share", "answer_share"),
                            zip(*leaks.values()),
                        )
                    ),
                }

    return map_text_batches(texts.select(row_key(), "text"), search_partition, schema)
