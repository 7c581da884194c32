"""Tests for the toxicity and quality classifiers, covering held-out accuracy and numerical correctness."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents_df,
    labels,
    edge_case_rows,
    random_text,
    collect_sorted_rows,
)
from wattloom.llm import gru
from wattloom.llm.quality import score_quality, compute_text_statistics, train_quality
from wattloom.llm.rule_ensemble import fit_rule_ensemble
from wattloom.llm.toxicity import drop_toxic, score_toxicity, train_toxicity


def make_toxic_text(seed: int, num_words: int = 80) -> str:
    """Prose with insults that are made up for the test: one fixed word, or one stem with any ending."""
    rng = random.Random(seed)
    words = random_text(seed, num_words).split()
    for position in rng.sample(range(num_words), 2):
        words[position] = rng.choice(
            ["Zorch!", "wuxq" + random_text(seed + position, 1)]
        )
    return " ".join(words)


def make_low_quality_text(seed: int) -> str:
    """Generate low-quality text that is all caps, full of symbols or repetitive."""
    return [
        random_text(seed).upper(),
        random_text(seed).replace(" ", " | "),
        f"{random_text(seed, 3)} " * 20,
    ][seed % 3]


@pytest.fixture(scope="module")
def network(spark):
    rows = [
        (n, make_toxic_text(n) if n % 5 == 0 else random_text(n, 80))
        for n in range(400)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(450)] + [
        (9000, 0),
        (9005, 0),
        (9007, None),
        (None, 1),
        (1, 7),
    ]
    return train_toxicity(
        make_documents_df(spark, rows + edge_case_rows()), labels(spark, label_rows)
    )


@pytest.fixture(scope="module")
def ensemble(spark):
    rows = [
        (n, make_low_quality_text(n) if n % 4 == 0 else random_text(n, 20 + n % 90))
        for n in range(400)
    ]
    label_rows = [(n, int(n % 4 != 0)) for n in range(400)] + [
        (9000, 0),
        (9007, None),
        (None, 1),
    ]
    return train_quality(
        make_documents_df(spark, rows + edge_case_rows()),
        labels(spark, label_rows),
        max_documents=300,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = gru.init_weights(rng.random(6), 2, 3, rng)
    weights = {name: values.astype(float) for name, values in weights.items()}
    features = rng.integers(7, size=(9, 4))
    windows = rng.integers(9, size=(4, 5))
    targets = np.array([0.0, 1.0, 1.0, 0.0])

    def compute_loss():
        toxic_label_prob = 0.1 + 0.8 * gru.sigmoid(
            gru.compute_logits(weights, features, windows)
        )
        return -np.log(np.where(targets, toxic_label_prob, 1 - toxic_label_prob)).mean()

    for name, gradient in gru.compute_gradients(
        weights, features, windows, targets, noise=0.1
    ).items():
        for index in np.ndindex(gradient.shape):
            base_loss = compute_loss()
            weights[name][index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            ), (name, index)
            weights[name][index] -= 1e-7


def test_detects_held_out_insults_including_unseen_suffixes(spark, network):
    rows = [
        (n, make_toxic_text(n) if n % 2 else random_text(n, 80))
        for n in range(1000, 1200)
    ]
    predictions = collect_sorted_rows(
        score_toxicity(make_documents_df(spark, rows), network), "doc_id", "predicted"
    )
    assert sum(predicted == n % 2 for n, predicted in predictions) >= 196


def test_detects_insults_at_any_position_in_long_text(spark, network):
    filler = random_text(1, 15_000)
    insults = "zorch and wuxqa"
    toxic_rows = [
        (1, f"{insults} {filler} {filler}"),
        (2, f"{filler} {insults} {filler}"),
        (3, f"{filler} {filler} {insults}"),
    ]
    docs = make_documents_df(spark, toxic_rows + edge_case_rows())
    assert collect_sorted_rows(drop_toxic(docs, network)) == collect_sorted_rows(
        make_documents_df(spark, edge_case_rows())
    )


def test_batch_scores_match_individual_scores(network):
    texts = [make_toxic_text(1).encode(), b"", random_text(2, 500).encode()]
    individual_scores = [network.score_texts([text])[0] for text in texts]
    np.testing.assert_allclose(network.score_texts(texts), individual_scores, atol=1e-5)


def test_quality_model_classifies_held_out_texts_with_few_rules(spark, ensemble):
    rows = [
        (n, random_text(n, 20 + n % 90) if n % 2 else make_low_quality_text(n))
        for n in range(1000, 1200)
    ]
    scored_df = score_quality(make_documents_df(spark, rows), ensemble)
    assert (
        sum(
            predicted == n % 2
            for n, predicted in collect_sorted_rows(scored_df, "doc_id", "predicted")
        )
        >= 196
    )
    assert 0 < len(ensemble.rules) <= 15
    assert "Python" not in scored_df._jdf.queryExecution().executedPlan().toString()


def test_compiled_rules_satisfy_lasso_optimality_conditions(spark):
    rng = np.random.default_rng(0)
    statistics = {name: rng.random(2000) for name in "abcd"}
    true_labels = (statistics["a"] > 0.5) & (statistics["b"] < 0.7)
    noisy_labels = (true_labels ^ (rng.random(2000) < 0.05)).astype(int)
    model = fit_rule_ensemble(statistics, noisy_labels, penalty=4.0)
    df = spark.createDataFrame(
        np.column_stack(list(statistics.values())).tolist(), list(statistics)
    )
    scores = np.array([row[0] for row in df.select(model.score()).collect()])
    assert np.mean((scores > 0.5) == true_labels) > 0.98
    for rule, weight in model.rules.items():
        rule_mask = np.all(
            [condition.holds(statistics[condition.statistic]) for condition in rule],
            axis=0,
        )
        assert (noisy_labels - scores)[rule_mask].sum() == pytest.approx(
            4.0 * np.sign(weight), abs=0.2
        )


def test_text_statistics_match_hand_computed_values(spark):
    stats = compute_text_statistics(
        make_documents_df(spark, [(1, "Ab cd.\n\nAb cd.\n#1 x!")])
    ).first()
    assert (
        stats.words,
        stats.words_per_line,
        stats.capitals_share,
        stats.symbols_share,
    ) == (6, 2, 0.1, 0.1)
    assert (
        stats.distinct_word_share
        == stats.distinct_line_share
        == stats.ended_line_share
        == 2 / 3
    )


@pytest.mark.parametrize(
    "model, score", [("network", score_toxicity), ("ensemble", score_quality)]
)
def test_scores_every_edge_case_row(spark, request, model, score):
    scored_rows = score(
        make_documents_df(spark, edge_case_rows()), request.getfixturevalue(model)
    ).collect()
    assert len(scored_rows) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 and row.predicted in (0, 1) for row in scored_rows
    )
    assert (
        score(make_documents_df(spark, []), request.getfixturevalue(model)).count() == 0
    )


@pytest.mark.parametrize(
    "train, score", [(train_toxicity, score_toxicity), (train_quality, score_quality)]
)
@pytest.mark.parametrize(
    "known", [[], [(1, 0), (2, 0)]], ids=["no labels", "one label"]
)
def test_score_is_constant_when_trained_on_fewer_than_two_classes(
    spark, train, score, known
):
    docs = make_documents_df(
        spark, [(1, random_text(1)), (2, None), (3, make_low_quality_text(3))]
    )
    ((probability, predicted),) = set(
        collect_sorted_rows(
            score(docs, train(docs, labels(spark, known))), "score", "predicted"
        )
    )
    assert 0 < probability < 1 and predicted == 0
