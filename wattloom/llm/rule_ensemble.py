"""Sparse rule ensembles (RuleFit; Friedman and Popescu, 2008): tree paths weighted by lasso logistic regression."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, exp, lit, when

from wattloom.llm.gru import sigmoid

_NUM_BINS = 128
_MIN_LEAF_SIZE = 3
_SHRINKAGE = 0.3


@dataclass(frozen=True, order=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, values: Column | np.ndarray) -> Column | np.ndarray:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Conjunction = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds are the intercept plus the weights of all matching rules."""

    intercept: float
    rules: dict[Conjunction, float]

    def score(self) -> Column:
        """Return the probability of label 1 as a single Spark expression over the feature columns."""
        log_odds = lit(self.intercept)
        for rule, weight in self.rules.items():
            is_match = reduce(
                and_, (condition.holds(col(condition.statistic)) for condition in rule)
            )
            log_odds += when(is_match, weight).otherwise(0.0)
        return 1 / (1 + exp(-log_odds))

    def __str__(self) -> str:
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules.items()
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int = 30,
    max_depth: int = 3,
    penalty: float = 2.0,
    seed: int = 0,
) -> RuleEnsemble:
    """Extract a rule from the path to each node of gradient-boosted trees, and keep those with a non-zero lasso weight.

    ``penalty`` is the L1 regularisation strength, in log likelihood per unit of weight. If either class is missing, the
    ensemble has no rules and the intercept is the smoothed log odds of label 1.
    """
    base_log_odds = float(
        np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )
    candidates = (
        set(
            _generate_candidate_rules(
                features, labels, base_log_odds, num_trees, max_depth, seed
            )
        )
        if len(set(labels)) > 1
        else ()
    )
    rules_by_mask = {}
    for rule in sorted(candidates, key=lambda rule: (len(rule), rule)):
        rules_by_mask.setdefault(_evaluate_rule(rule, features).tobytes(), rule)
    if not rules_by_mask:
        return RuleEnsemble(base_log_odds, {})
    design = np.column_stack([np.frombuffer(mask, bool) for mask in rules_by_mask])
    intercept, *weights = _fit_lasso_logistic(design, labels, penalty).tolist()
    return RuleEnsemble(
        intercept,
        {
            rule: weight
            for rule, weight in zip(rules_by_mask.values(), weights)
            if weight
        },
    )


def _evaluate_rule(rule: Conjunction, features: dict[str, np.ndarray]) -> np.ndarray:
    return reduce(
        and_, (condition.holds(features[condition.statistic]) for condition in rule)
    )


def _generate_candidate_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    base_log_odds: float,
    num_trees: int,
    max_depth: int,
    seed: int,
) -> Iterator[Conjunction]:
    """Yield the node paths of boosted trees. Each tree samples half of the features to diversify the rules."""
    rng = np.random.default_rng(seed)
    quantiles = np.linspace(0, 1, _NUM_BINS + 1)[1:]
    bins = {
        name: np.quantile(values, quantiles).searchsorted(values)
        for name, values in features.items()
    }
    log_odds = np.full(len(labels), base_log_odds)
    for _ in range(num_trees):
        probs = sigmoid(log_odds)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        feature_names = rng.permutation(list(features))[
            : (len(features) + 1) // 2
        ].tolist()
        nodes = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            split = (
                _find_best_split(feature_names, bins, rows, residuals, hessians)
                if len(path) < max_depth
                else None
            )
            if split is None:
                log_odds[rows] += (
                    _SHRINKAGE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )
                continue
            name, left_rows, right_rows = split
            threshold = (
                float(
                    features[name][left_rows].max() + features[name][right_rows].min()
                )
                / 2
            )
            for above, child_rows in ((False, left_rows), (True, right_rows)):
                nodes.append(
                    (
                        tuple(sorted((*path, Condition(name, above, threshold)))),
                        child_rows,
                    )
                )
                yield nodes[-1][0]


def _find_best_split(
    feature_names: Sequence[str],
    bins: dict[str, np.ndarray],
    rows: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[str, np.ndarray, np.ndarray] | None:
    """Return the feature name, left rows and right rows of the highest-gain split, or None if no gain exceeds 1."""
    best_split, best_gain = None, 1.0
    for name in feature_names:
        row_bins = bins[name][rows]
        left = np.cumsum(
            [
                np.bincount(row_bins, weights, _NUM_BINS)
                for weights in (residuals[rows], hessians[rows], None)
            ],
            axis=1,
        )
        right = left[:, -1:] - left
        scores = left[0] ** 2 / (left[1] + 1) + right[0] ** 2 / (right[1] + 1)
        gains = np.where(
            np.minimum(left[2], right[2]) >= _MIN_LEAF_SIZE, scores - scores[-1], 0
        )
        if gains.max() > best_gain:
            best_split = (
                name,
                rows[row_bins <= gains.argmax()],
                rows[row_bins > gains.argmax()],
            )
            best_gain = gains.max()
    return best_split


def _fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float, max_iter: int = 300
) -> np.ndarray:
    """Fit the intercept and weights by coordinate descent with damped Newton steps over the deduplicated rows."""
    rows, counts = np.unique(
        np.packbits(np.column_stack([labels > 0, design]), axis=1),
        axis=0,
        return_counts=True,
    )
    labels, *columns = np.unpackbits(rows, axis=1, count=design.shape[1] + 1).T
    rows_by_rule = [np.arange(len(rows)), *map(np.flatnonzero, columns)]
    weights = np.zeros(len(rows_by_rule))
    log_odds = np.zeros(len(rows))
    for iteration in range(max_iter):
        previous_weights = weights.copy()
        for rule_idx in (
            np.flatnonzero(weights) if iteration % 10 else range(len(rows_by_rule))
        ):
            rule_rows = rows_by_rule[rule_idx]
            probs = sigmoid(log_odds[rule_rows])
            hessian = counts[rule_rows] @ (probs * (1 - probs)) + 1e-6
            unpenalised = (
                weights[rule_idx]
                + counts[rule_rows] @ (labels[rule_rows] - probs) / hessian
            )
            soft_thresholded = np.sign(unpenalised) * max(
                abs(unpenalised) - (penalty if rule_idx else 0) / hessian, 0
            )
            step = min(max(soft_thresholded - weights[rule_idx], -1), 1)
            weights[rule_idx] += step
            log_odds[rule_rows] += step
        if iteration % 10 == 0 and np.abs(weights - previous_weights).max() < 1e-3:
            break
    return weights
