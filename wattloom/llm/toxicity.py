"""Toxicity scoring with a bidirectional GRU over sliding windows of each document.

A document's score is the maximum over its windows, so toxic content is detected regardless of position or text length.
Labels are per document, not per window, so training alternates between selecting each document's top-scoring window
and fitting on it. Spark counts the words and character n-grams in the labelled sample to select the vocabulary.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, length, lit, log, when

from wattloom.functions.hashing import GOLDEN_GAMMA
from wattloom.llm import gru
from wattloom.llm.samples import sample_labelled_documents
from wattloom.llm.texts import (
    Symbols,
    Words,
    distinct,
    map_text_batches,
    ensure_min_partitions,
    run_start_mask,
    make_text_udf,
)
from wattloom.workspace import scratch_scope, stage

TOXICITY_THRESHOLD = 0.3

# Lengths of the prefix and suffix n-grams used as a word's character features.
_LEADING, _TRAILING = range(3, 9), range(3, 6)

_FILTER_BITS = 18


@dataclass(frozen=True)
class TrainingConfig:
    """Network hyperparameters and training data limits.

    The vocabulary is built from at most ``max_documents`` labelled documents: the ``common_features`` most frequent
    words and n-grams, plus up to ``telling_features`` that are associated with the toxic class with a log-likelihood
    ratio of at least ``min_significance``. Training uses at most ``max_bytes_per_class`` of untruncated text per label.
    """

    max_documents: int = 20_000
    max_bytes_per_class: int = 3_000_000
    common_features: int = 2_000
    telling_features: int = 20_000
    min_significance: float = 6.0
    window: int = 32
    stride: int = 24
    embedding: int = 4
    units: int = 8
    passes: int = 3
    steps_per_pass: int = 70
    batch: int = 64
    learning_rate: float = 0.02
    embedding_rate: float = 0.001
    label_noise: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of sorted feature hashes, the network weights, and the window size and stride in words."""

    vocabulary: np.ndarray
    weights: gru.Weights
    window: int
    stride: int

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts are scored as one window of padding."""
        return make_text_udf(self.score_texts, "double")(text)

    def score_texts(self, texts: Sequence[bytes]) -> np.ndarray:
        features, windows, text_idx = self.encode(texts)
        max_logits = np.maximum.reduceat(
            gru.compute_logits(self.weights, features, windows),
            np.flatnonzero(run_start_mask(text_idx)),
        )
        return gru.sigmoid(max_logits.astype(float))

    def encode(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return feature rows (distinct words plus padding), windows of row indices, and each window's text index."""
        words, word_ids, hashes = _extract_word_features(texts)
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[self.vocabulary >> (64 - _FILTER_BITS)] = True
        candidates = np.flatnonzero(
            prefilter.take((hashes >> (64 - _FILTER_BITS)).view(np.int64))
        )
        vocab_idx = self.vocabulary.searchsorted(hashes.flat[candidates])
        features = np.zeros((len(hashes) + 1, hashes.shape[1]), np.intp)
        features.flat[candidates] = np.where(
            self.vocabulary.take(vocab_idx, mode="clip") == hashes.flat[candidates],
            vocab_idx + 1,
            0,
        )
        text_idx, word_idx = words.windows(self.window, self.stride)
        return features, np.append(word_ids, len(hashes))[word_idx], text_idx


def train_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train the network to predict the ``label`` of each ``doc_id`` from its text alone.

    Training requires examples of both classes. Otherwise the model predicts the smoothed fraction of toxic labels for
    every text, which is near 0 if there are no labels.
    """
    with scratch_scope():
        sample = sample_labelled_documents(docs, labels, training.max_documents)
        toxic_count, total_count = sample.agg(
            count_if(col("label") == 1), count("*")
        ).first()
        vocabulary, evidence = _select_vocabulary(sample, training)
        examples = (
            _limit_sample_bytes(sample, training.max_bytes_per_class)
            .toArrow()
            .sort_by("draw")
        )
    rng = np.random.default_rng(training.seed)
    weights = gru.init_weights(evidence, training.embedding, training.units, rng)
    model = ToxicityModel(vocabulary, weights, training.window, training.stride)
    if len(examples["label"].unique()) == 2:
        _fit(
            model,
            examples["text"].to_pylist(),
            examples["label"].to_numpy(),
            training,
            rng,
        )
    else:
        weights["heads"][:] = 0
    weights["bias"] += np.log((toxic_count + 0.01) / (total_count - toxic_count + 1))
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` for each row. Scores at or above the threshold count as toxic."""
    scored = ensure_min_partitions(docs.select("doc_id", "text")).select(
        "doc_id", model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the documents that score below the threshold."""
    return ensure_min_partitions(docs).where(model.score("text") < threshold)


def _extract_word_features(
    texts: Sequence[bytes],
) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the words, their indices into the distinct words, and each distinct word's feature hashes (0 = absent)."""
    symbols = Symbols.of_characters(texts)
    words = symbols.words()
    order = np.argsort(words.hashes)
    is_first = run_start_mask(words.hashes[order])
    word_ids = np.empty(len(order), np.intp)
    word_ids[order] = np.cumsum(is_first) - 1
    distinct_idx = order[is_first]
    starts = words.starts[distinct_idx]
    lengths = words.lengths[distinct_idx]
    columns = [words.hashes[distinct_idx]]
    for origin, direction, ngram_sizes in (
        (starts, 1, _LEADING),
        (starts + lengths - 1, -1, _TRAILING),
    ):
        rolling_hash = np.full(len(starts), (direction + 2) << 32, np.uint64)
        for size in range(1, ngram_sizes.stop):
            rolling_hash = (
                rolling_hash
                + symbols.codes.take(origin + direction * (size - 1), mode="clip")
            ) * GOLDEN_GAMMA
            if size in ngram_sizes:
                columns.append(rolling_hash * (lengths >= size))
    return words, word_ids, np.column_stack(columns)


def _count_features(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the document frequency of each feature, per batch and label."""
    for batch in parts:
        words, word_ids, hashes = _extract_word_features(batch["text"].to_pylist())
        features_per_doc = [
            distinct(hashes[doc_word_ids].ravel())
            for doc_word_ids in np.split(word_ids, words.offsets[1:-1])
        ]
        labels = np.repeat(
            batch["label"].to_numpy(),
            [len(doc_features) for doc_features in features_per_doc],
        )
        all_features = np.concatenate(features_per_doc)
        for label in (0, 1):
            features, counts = np.unique(
                all_features[(labels == label) & (all_features != 0)],
                return_counts=True,
            )
            yield {
                "feature": features.view(np.int64),
                "documents": counts,
                "toxic": counts * label,
            }


def _select_vocabulary(
    sample: DataFrame, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the selected features and the strength of each one's association with toxicity."""
    counts = map_text_batches(
        sample,
        _count_features,
        "feature bigint, documents bigint, toxic bigint",
        1 << 22,
    )
    counts = stage(
        counts.groupBy("feature").agg(
            *(F.sum(name).alias(name) for name in ("documents", "toxic"))
        )
    )
    doc_count = col("documents")
    toxic_count = col("toxic")
    base_rate = (
        counts.agg((F.sum(toxic_count) + 1) / (F.sum(doc_count) + 2)).first()[0] or 0.5
    )

    def llr_term(observed: Column, expected_rate: float) -> Column:
        return coalesce(
            observed * log(observed / (doc_count * expected_rate)), lit(0.0)
        )

    llr = llr_term(toxic_count, base_rate) + llr_term(
        doc_count - toxic_count, 1 - base_rate
    )
    excess_rate = (toxic_count / (doc_count + 1) - base_rate) / (1 - base_rate)
    is_predictive = (llr >= training.min_significance) & (excess_rate > 0)
    predictive = (
        counts.where(is_predictive)
        .orderBy(llr.desc(), "feature")
        .limit(training.telling_features)
    )
    common = (
        counts.where(~is_predictive)
        .orderBy(doc_count.desc(), "feature")
        .limit(training.common_features)
    )
    evidence = when(is_predictive, 3 * excess_rate**2).otherwise(0.0).alias("evidence")
    selected = predictive.union(common).select("feature", evidence).toArrow()
    hashes = selected["feature"].to_numpy().view(np.uint64)
    return np.sort(hashes), selected["evidence"].to_numpy()[np.argsort(hashes)]


def _limit_sample_bytes(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Keep the first texts of each label, in ``draw`` order, that fit in ``max_bytes`` in total without truncation."""
    texts = sample.withColumn("text", col("text").cast("binary")).where(
        length("text") <= max_bytes
    )
    sizes = texts.select("label", "draw", length("text")).toArrow().sort_by("draw")
    labels, draws, lengths = (column.to_numpy() for column in sizes.columns)
    is_selected = lit(False)
    for label in set(labels.tolist()):
        selected_draws = draws[labels == label][
            lengths[labels == label].cumsum() <= max_bytes
        ]
        is_selected |= (col("label") == label) & (
            col("draw") <= int(selected_draws[-1])
        )
    return texts.where(is_selected)


def _fit(
    model: ToxicityModel,
    texts: list[bytes],
    labels: np.ndarray,
    training: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Train in place with Adam on class-balanced batches. The first pass selects windows by feature evidence."""
    weights = model.weights
    features, windows, text_idx = model.encode(texts)
    rows_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    first_moments, second_moments = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step in range(training.passes * training.steps_per_pass):
        if step % training.steps_per_pass == 0:
            evidence = weights["embeddings"][features, 0].max(axis=1)
            window_scores = (
                gru.compute_logits(weights, features, windows)
                if step
                else evidence[windows].max(axis=1)
            )
            top_windows = windows[
                np.lexsort((-window_scores, text_idx))[run_start_mask(text_idx)]
            ]
        batch = np.concatenate(
            [rng.choice(rows, training.batch // 2) for rows in rows_by_label]
        )
        gradients = gru.compute_gradients(
            weights,
            features,
            top_windows[batch],
            labels[batch].astype("f4"),
            training.label_noise,
        )
        for name, gradient in gradients.items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            learning_rate = (
                training.embedding_rate
                if name == "embeddings"
                else training.learning_rate
            )
            learning_rate *= (1 - 0.99 ** (step + 1)) ** 0.5 / (1 - 0.9 ** (step + 1))
            weights[name] -= (
                learning_rate
                * first_moments[name]
                / (np.sqrt(second_moments[name]) + 1e-6)
            )
