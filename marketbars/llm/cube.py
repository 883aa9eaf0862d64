"""Balanced sampling with the cube method, which preserves inclusion probabilities and closely matches expected totals.

See Deville and Tillé, "Efficient Balanced Sampling: The Cube Method", 2004, and Chauvet and Tillé, "A Fast Algorithm
for Balanced Sampling", 2006. Two totals are balanced here: the number of units, and the sum of their sizes.
"""

import numpy as np

# Maximum undecided units after the flight phase: few enough to try every rounding, but enough to find a close one.
LANDING_UNITS = 14

_EPSILON = 1e-9
# Landing cost per unit of count error, as a fraction of the mean size, and the tolerance for near-optimal roundings.
_COUNT_COST = 0.01
_LANDING_TOLERANCE = 0.01


def is_undecided(probs: np.ndarray) -> np.ndarray:
    """Return a mask of the inclusion probabilities strictly between 0 and 1."""
    return (probs > 0) & (probs < 1)


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Run a random walk on the inclusion probabilities until at most ``LANDING_UNITS`` are undecided.

    Both totals and all expected values are preserved. For any three units, the cross product of their sizes with a
    vector of ones gives a direction that changes neither total. Each triple moves forwards or backwards along it until
    one probability reaches 0 or 1. Disjoint triples are updated together.
    """
    probs = probs.astype(float)
    while (
        excess := len(undecided := np.flatnonzero(is_undecided(probs))) - LANDING_UNITS
    ) > 0:
        triples = rng.permutation(undecided)[
            : 3 * min(len(undecided) // 3, excess)
        ].reshape(-1, 3)
        direction = np.cross(sizes[triples], np.ones(3))
        current = probs[triples]
        direction[~direction.any(axis=1)] = (1, -1, 0)
        with np.errstate(divide="ignore"):
            max_forward = (
                np.where(direction > 0, 1 - current, current) / np.abs(direction)
            ).min(axis=1)
            max_backward = (
                np.where(direction > 0, current, 1 - current) / np.abs(direction)
            ).min(axis=1)
        steps = np.where(
            rng.random(len(triples)) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        updated = current + steps[:, None] * direction
        probs[triples] = np.where(
            np.abs(updated - np.rint(updated)) < _EPSILON, np.rint(updated), updated
        )
    return probs


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the undecided probabilities by sampling one of the lowest-cost roundings, weighted by likelihood.

    Balance takes priority, so the inclusion probabilities of these few units are only approximately preserved.
    """
    probs, undecided = probs.copy(), np.flatnonzero(is_undecided(probs))
    if len(undecided):
        roundings = (
            np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided)) & 1
        )
        errors = roundings - probs[undecided]
        cost = np.abs(errors @ sizes[undecided]) / max(
            sizes[undecided].mean(), 1
        ) + _COUNT_COST * np.abs(errors.sum(axis=1))
        candidates = roundings[cost <= cost.min() + _LANDING_TOLERANCE]
        likelihood = np.where(candidates, probs[undecided], 1 - probs[undecided]).prod(
            axis=1
        )
        probs[undecided] = rng.choice(candidates, p=likelihood / likelihood.sum())
    return probs
