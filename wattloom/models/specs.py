"""Regressor specifications and their hyperparameters."""

from dataclasses import dataclass

SEED = 42

# Maximum number of quantile bins per feature when searching for tree splits.
TREE_BINS = 32


@dataclass(frozen=True)
class LinearSpec:
    """Least squares with an unpenalised intercept, on unscaled features.

    ``ridge`` is the L2 penalty relative to the sum of squared errors, and ``lasso`` is the L1 penalty relative to
    half the mean squared error. The features at the indices in ``without`` are excluded and get zero weight.
    """

    ridge: float = 0.0
    lasso: float = 0.0
    iterations: int = 500
    without: tuple[int, ...] = ()


@dataclass(frozen=True)
class RandomForestSpec:
    """A random forest that averages trees trained on bootstrap samples, considering all features at every split."""

    trees: int
    depth: int
    min_leaf: int = 20

    leaves = None
    input_share = 1.0

    @property
    def rate(self) -> float:
        """The weight of each tree."""
        return 1 / self.trees


@dataclass(frozen=True)
class GradientBoostingSpec:
    """Gradient-boosted trees with squared loss. If ``leaves`` is set, trees grow leaf-wise (best split first)."""

    trees: int
    rate: float
    depth: int | None = None
    leaves: int | None = None
    row_share: float = 1.0
    input_share: float = 1.0
    min_leaf: int = 20


TreeSpec = RandomForestSpec | GradientBoostingSpec
ModelSpec = LinearSpec | TreeSpec

REGRESSORS = {
    "linear": LinearSpec(),
    "ridge": LinearSpec(ridge=1.0),
    "lasso": LinearSpec(lasso=0.001),
    "random_forest": RandomForestSpec(trees=80, depth=12),
    "boosted": GradientBoostingSpec(trees=80, rate=0.1, depth=3),
    "deep_boosted": GradientBoostingSpec(
        trees=80, rate=0.1, depth=6, row_share=0.9, input_share=0.9
    ),
    "leafwise_boosted": GradientBoostingSpec(
        trees=80, rate=0.05, leaves=31, row_share=0.9, input_share=0.9
    ),
}
