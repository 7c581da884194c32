"""Per-region least squares, ridge and lasso regression, solved from each region's moments."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from wattloom.functions.numeric import FLAT
from wattloom.models.examples import Examples
from wattloom.models.fitted import MODEL_TERMS_SCHEMA, try_fit
from wattloom.models.moments import covariance, map_region_moments
from wattloom.models.specs import LinearSpec

# Lagged features are collinear. Directions with less than this fraction of the largest variance count as redundant.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_linear(examples: Examples, specs: Mapping[str, LinearSpec]) -> DataFrame:
    """Fit the named models for every region in a single pass over the examples."""
    return map_region_moments(
        examples,
        lambda moments: fit_linear_from_moments(moments["all"], specs),
        MODEL_TERMS_SCHEMA,
        {"all": Fraction(1)},
    )


def fit_linear_from_moments(
    moments: dict, specs: Mapping[str, LinearSpec]
) -> list[dict]:
    """Fit the named models for one region and return them as model table rows."""
    return [
        term
        for name, spec in specs.items()
        for term in try_fit(name, partial(_fit_terms, moments, spec))
    ]


def solve_linear_model(moments: dict, spec: LinearSpec) -> dict:
    """Return the ``intercept`` and ``weights`` that minimise the spec's objective."""
    equations = NormalEquations(moments, spec.ridge, spec.without)
    if spec.lasso:
        return equations.model(
            _solve_lasso_admm(equations, spec.lasso / equations.scale, spec.iterations)
        )
    if spec.ridge:
        return equations.model(
            np.linalg.lstsq(equations.gram, equations.goal, rcond=np.finfo(float).eps)[
                0
            ]
        )
    return equations.model(
        np.linalg.pinv(equations.gram, _COLLINEARITY_TOLERANCE, hermitian=True)
        @ equations.goal
    )


class NormalEquations:
    """The normal equations ``gram @ solution = goal`` over the non-constant features, each divided by its ``scale``."""

    def __init__(self, moments: dict, ridge: float = 0.0, without: Sequence[int] = ()):
        cov = covariance(moments)
        self.count = moments["count"]
        self.mean = moments["mean"]
        is_used = np.sqrt(cov.diagonal()[:-1]) > FLAT * np.maximum(
            np.abs(self.mean[:-1]), 1
        )
        is_used[list(without)] = False
        self.varying = np.flatnonzero(is_used)
        feature_cov = (
            cov[np.ix_(self.varying, self.varying)]
            + np.eye(len(self.varying)) * ridge / self.count
        )
        self.scale = np.sqrt(feature_cov.diagonal())
        self.gram = feature_cov / np.outer(self.scale, self.scale)
        self.goal = cov[self.varying, -1] / self.scale

    def model(self, solution: np.ndarray) -> dict:
        """Convert a scaled solution to an intercept and weights in the original feature units."""
        weights = np.zeros(len(self.mean) - 1)
        weights[self.varying] = solution / self.scale
        return {
            "train_windows": self.count,
            "intercept": self.mean[-1] - weights @ self.mean[:-1],
            "weights": weights,
        }


def _fit_terms(moments: dict, spec: LinearSpec) -> list[dict]:
    return [solve_linear_model(moments, spec)]


def _solve_lasso_admm(
    equations: NormalEquations, penalty: np.ndarray, iterations: int
) -> np.ndarray:
    """Solve the lasso with ADMM (Boyd et al., 2011). Coordinate descent converges slowly on features this collinear."""
    z = dual = best = np.zeros(len(penalty))
    if (np.abs(equations.goal) <= penalty).all():
        return best
    eigenvalues, eigenvectors = np.linalg.eigh(equations.gram)

    def objective(solution: np.ndarray) -> float:
        return solution @ (
            equations.gram @ solution / 2 - equations.goal
        ) + penalty @ np.abs(solution)

    # A good rho is near the ratio of the penalty to the weight magnitude. The iterations sweep a range around that.
    base_rho = max(
        np.median(penalty) / np.abs(equations.goal).max(), _COLLINEARITY_TOLERANCE
    )
    for rho in np.geomspace(100 * base_rho, base_rho / 10, iterations - 1):
        x = eigenvectors @ (
            (equations.goal + rho * z - dual) @ eigenvectors / (eigenvalues + rho)
        )
        shifted = x + dual / rho
        z = np.sign(shifted) * np.maximum(np.abs(shifted) - penalty / rho, 0.0)
        dual = dual + rho * (x - z)
        best = min(best, z, key=objective)

    # Once the weights' signs are correct the objective is quadratic, so a final Newton step reaches the optimum.
    active = np.flatnonzero(best)
    polished = best.copy()
    gradient = equations.gram @ best - equations.goal + penalty * np.sign(best)
    polished[active] -= (
        np.linalg.pinv(
            equations.gram[np.ix_(active, active)],
            _COLLINEARITY_TOLERANCE,
            hermitian=True,
        )
        @ gradient[active]
    )
    return polished if (np.sign(polished) == np.sign(best)).all() else best
