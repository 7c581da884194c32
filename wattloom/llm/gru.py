"""Forward and backward passes of a bidirectional GRU with attention pooling over word and character inputs.

Each word is a row of feature ids: the word id followed by its character n-gram ids, with 0 for unknown features. Its
input vector is the word embedding concatenated with the max-pooled n-gram embeddings. Hidden states have the axes
(time, direction, unit, window), so one matrix multiplication advances both directions and all windows.
"""

from collections.abc import Iterator

import numpy as np

Weights = dict[str, np.ndarray]

# Number of windows scored per batch, small enough for their hidden states to stay in the CPU cache.
_WINDOW_BATCH_SIZE = 512


def init_weights(
    feature_scores: np.ndarray,
    embedding_dim: int,
    hidden_size: int,
    rng: np.random.Generator,
) -> Weights:
    """Initialise small random weights, setting the first embedding dimension of each feature to its score."""

    def random_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    embeddings = 0.1 * random_normal(len(feature_scores) + 1, embedding_dim)
    embeddings[0], embeddings[1:, 0] = 0, feature_scores
    return {
        "embeddings": embeddings,
        "input": random_normal(2, 3 * hidden_size, 2 * embedding_dim + 1),
        "recurrent": 0.5 * random_normal(2, 3 * hidden_size, hidden_size),
        "heads": random_normal(2, 2 * hidden_size),
        "bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    values = np.tanh(0.5 * values)
    values += 1
    values *= 0.5
    return values


def compute_logits(
    weights: Weights, features: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Return the logit of each window. A window lists its words as row indices into ``features``."""
    vectors = _embed(weights, features)
    logits = []
    for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
        inputs = _bidirectional_inputs(
            vectors, windows[start : start + _WINDOW_BATCH_SIZE]
        )
        attention, word_logits = _apply_attention(
            weights, np.stack([state for state, *_ in _forward_steps(weights, inputs)])
        )
        logits.append((attention * word_logits).sum(axis=0))
    return np.concatenate(logits) + weights["bias"]


def compute_gradients(
    weights: Weights,
    features: np.ndarray,
    windows: np.ndarray,
    labels: np.ndarray,
    noise: float,
) -> Weights:
    """Compute gradients of the mean cross-entropy over the windows using backpropagation through time.

    Each label is assumed to be wrong with probability ``noise``, so labels that their window does not support
    contribute little to the gradient.
    """
    features = features[windows.ravel()]
    windows = np.arange(windows.size).reshape(windows.shape)
    inputs = _bidirectional_inputs(_embed(weights, features), windows)
    states, prev_states, updates, resets, candidates, hidden_projs = map(
        np.stack, zip(*_forward_steps(weights, inputs))
    )
    attention, word_logits = _apply_attention(weights, states)
    pooled = (attention * word_logits).sum(axis=0)
    prob = sigmoid(pooled + weights["bias"])
    toxic_likelihood = noise + (1 - 2 * noise) * labels
    posterior = (
        prob
        * toxic_likelihood
        / (prob * toxic_likelihood + (1 - prob) * (1 - toxic_likelihood))
    )
    grad_logit = (prob - posterior) / len(labels)

    grad_heads = (
        np.stack([attention * (word_logits - pooled), attention], axis=1) * grad_logit
    )
    grad_heads = np.stack([grad_heads, grad_heads[::-1]], axis=1)
    grad_states = _heads_by_direction(weights).mT @ grad_heads
    grad_input = []
    grad_recurrent = []
    grad_from_next = 0
    for step in reversed(range(len(states))):
        update = updates[step]
        reset = resets[step]
        candidate = candidates[step]
        grad_state = grad_states[step] + grad_from_next
        grad_candidate = grad_state * update * (1 - candidate**2)
        grad_update = (
            grad_state * (candidate - prev_states[step]) * update * (1 - update)
        )
        grad_reset = grad_candidate * hidden_projs[step] * reset * (1 - reset)
        grad_input.append(
            np.concatenate([grad_update, grad_reset, grad_candidate], axis=1)
        )
        grad_recurrent.append(
            np.concatenate([grad_update, grad_reset, grad_candidate * reset], axis=1)
        )
        grad_from_next = (
            grad_state * (1 - update) + weights["recurrent"].mT @ grad_recurrent[-1]
        )
    grad_input = np.stack(grad_input[::-1])
    grad_recurrent = np.stack(grad_recurrent[::-1])

    grad_vectors = grad_input.mT @ weights["input"]
    grad_words = (
        (grad_vectors[:, 0] + grad_vectors[::-1, 1])
        .swapaxes(0, 1)
        .reshape(len(features), -1)
    )
    return {
        "embeddings": _embedding_gradient(weights["embeddings"], features, grad_words),
        "input": (grad_input @ inputs).sum(axis=0),
        "recurrent": (grad_recurrent @ prev_states.mT).sum(axis=0),
        "heads": np.hstack(list((grad_heads @ states.mT).sum(axis=0))),
        "bias": grad_logit.sum(keepdims=True),
    }


def _embed(weights: Weights, features: np.ndarray) -> np.ndarray:
    """Return each word's input vector, with a constant 1 appended for the gate biases."""
    table = weights["embeddings"]
    pooled_ngrams = table.take(features[:, 1:].T, axis=0).max(axis=0)
    return np.hstack(
        [
            table.take(features[:, 0], axis=0),
            pooled_ngrams,
            np.ones((len(features), 1), table.dtype),
        ]
    )


def _embedding_gradient(
    table: np.ndarray, features: np.ndarray, grad_words: np.ndarray
) -> np.ndarray:
    embedding_dim = table.shape[1]
    max_ngram_ids = np.take_along_axis(
        features[:, 1:], table[features[:, 1:]].argmax(axis=1), axis=1
    )
    rows = np.hstack([np.repeat(features[:, :1], embedding_dim, axis=1), max_ngram_ids])
    flat_indices = rows * embedding_dim + np.tile(np.arange(embedding_dim), 2)
    return np.bincount(
        flat_indices.ravel(), grad_words[:, :-1].ravel(), table.size
    ).reshape(table.shape)


def _bidirectional_inputs(vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return inputs with the axes (time, direction, window, component). The second direction is time-reversed."""
    return vectors.take(np.stack([windows.T, windows.T[::-1]], axis=1), axis=0)


def _forward_steps(
    weights: Weights, inputs: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each step's state, previous state, update gate, reset gate, candidate and candidate's recurrent term."""
    hidden_size = weights["recurrent"].shape[-1]
    state = np.zeros((2, hidden_size, inputs.shape[2]), inputs.dtype)
    for step_inputs in inputs:
        input_proj = weights["input"] @ step_inputs.mT
        recurrent_proj = weights["recurrent"] @ state
        gates = sigmoid(
            input_proj[:, : 2 * hidden_size] + recurrent_proj[:, : 2 * hidden_size]
        )
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        hidden_proj = recurrent_proj[:, 2 * hidden_size :]
        candidate = np.tanh(input_proj[:, 2 * hidden_size :] + reset * hidden_proj)
        prev_state = state
        state = state + update * (candidate - state)
        yield state, prev_state, update, reset, candidate, hidden_proj


def _heads_by_direction(weights: Weights) -> np.ndarray:
    return np.stack(np.split(weights["heads"], 2, axis=1))


def _apply_attention(
    weights: Weights, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's attention weight and its logit, computed from its forward and backward states."""
    head_outputs = _heads_by_direction(weights) @ states
    attention_scores, word_logits = (
        head_outputs[:, 0] + head_outputs[::-1, 1]
    ).swapaxes(0, 1)
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    return attention / attention.sum(axis=0), word_logits
