"""Flight and landing phases of the cube method for balanced sampling (Deville and Tillé, 2004).

Both operate on one block of units. The sample is balanced on two totals: the unit count and the sum of unit sizes.
"""

import numpy as np

# The flight phase stops at this many undecided units; the landing phase enumerates all of their subsets.
LANDING_UNITS = 14

_TOLERANCE = 1e-9

# Landing phase penalty for missing the target count by one unit, as a fraction of the mean unit size.
_COUNT_WEIGHT = 0.1


def undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > _TOLERANCE) & (probs < 1 - _TOLERANCE))


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Update inclusion probabilities, preserving both totals, until at most ``LANDING_UNITS`` units are undecided.

    Each step moves along a null space direction until a probability reaches 0 or 1. Its sign is chosen at random so
    that every unit's expected value is unchanged. The direction balances the first undecided unit against the rest,
    so passing the largest units first leaves the small ones for the landing phase.
    """
    probs = probs.copy()
    while len(undecided := undecided_indices(probs)) > LANDING_UNITS:
        undecided_probs = probs[undecided]
        direction = _null_space_direction(undecided_probs, sizes[undecided])
        upper_ratio = direction / (1 - undecided_probs)
        lower_ratio = direction / undecided_probs
        forward = 1 / max(upper_ratio.max(), -lower_ratio.min())
        backward = 1 / max(lower_ratio.max(), -upper_ratio.min())
        step = forward if rng.random() * (forward + backward) < backward else -backward
        probs[undecided] = undecided_probs + step * direction
    result = np.round(probs)
    result[undecided] = probs[undecided]
    return result


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the undecided units to the 0/1 assignment that best matches both totals, prioritising total size."""
    undecided = undecided_indices(probs)
    assignments = (
        np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided))
    ) & 1
    errors = assignments - probs[undecided]
    count_weight = _COUNT_WEIGHT * max(
        sizes[undecided].sum() / max(len(undecided), 1), 1
    )
    result = np.round(probs)
    result[undecided] = assignments[
        np.argmin(
            (errors @ sizes[undecided]) ** 2 + (count_weight * errors.sum(axis=1)) ** 2
        )
    ]
    return result


def _null_space_direction(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a direction that preserves both totals: one unit's indicator minus its weighted regression on size."""
    weights = probs * (1 - probs)
    total_weight = weights.sum()
    centred = sizes - weights @ sizes / total_weight
    weighted_deviations = weights * centred
    sum_of_squares = weighted_deviations @ centred
    for unit in range(len(sizes)):
        direction = weights / -total_weight
        if sum_of_squares > _TOLERANCE:
            direction -= weighted_deviations * (centred[unit] / sum_of_squares)
        direction[unit] += 1
        if direction[unit] > 1e-6:
            return direction
    raise ValueError(
        "Fewer than three units leave no direction that keeps both totals."
    )
