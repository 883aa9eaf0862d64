"""Sequence packing plans computed from a length histogram, so planning cost is independent of corpus size.

See Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021, and Lawson and Hanson, "Solving
Least Squares Problems", 1974. A *pattern* lists the piece lengths packed into one sequence; a *plan* maps each pattern
to its number of sequences. ``histogram[n]`` counts the pieces of length ``n``, up to the sequence capacity.
"""

from collections import Counter

import numpy as np

Plan = Counter[tuple[int, ...]]

_TOLERANCE = 1e-7
_STEPS_PER_LENGTH = 8
# Round repeat counts to nearest, down, or further down. Lower counts free up short pieces to fill gaps in the residual.
_ROUNDING_SHIFTS = (0.5, 0.001, -0.5, -1.5, -4)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all patterns of one to three observed lengths that fill a sequence exactly.

    Each column is one pattern, sorted in descending order and padded with zeros.
    """
    capacity = len(histogram) - 1
    present = (histogram > 0) | (np.arange(capacity + 1) == 0)
    longest, middle = np.meshgrid(
        np.flatnonzero(present), np.flatnonzero(present), indexing="ij"
    )
    shortest = capacity - longest - middle
    valid = (
        (longest >= middle)
        & (middle >= shortest)
        & (shortest >= 0)
        & present[np.maximum(shortest, 0)]
    )
    return np.stack([longest[valid], middle[valid], shortest[valid]])


class _ActiveSet:
    """The active patterns and the inverse of their Gram matrix, which is updated incrementally."""

    def __init__(self, patterns: np.ndarray, n_lengths: int) -> None:
        self._patterns = patterns
        self._n_lengths = n_lengths
        self._inverse = np.zeros((n_lengths, n_lengths))
        self.members = np.zeros(0, np.int64)

    def usage(self, pattern_ids: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """Return the length histogram consumed by the given patterns at the given repeat counts."""
        used = np.bincount(
            self._patterns[:, pattern_ids].ravel(), np.tile(repeats, 3), self._n_lengths
        ).astype(float)
        used[0] = 0
        return used

    def solve(self, histogram: np.ndarray) -> np.ndarray:
        """Fit the active patterns' repeat counts to a histogram by unconstrained least squares."""
        size = len(self.members)
        return self._inverse[:size, :size] @ histogram[
            self._patterns[:, self.members]
        ].sum(axis=0)

    def add(self, pattern_id: int) -> bool:
        """Append a pattern if it is linearly independent of the active ones, and return whether it was added."""
        size = len(self.members)
        column = self.usage(np.array([pattern_id]), np.ones(1))
        coefficients = self.solve(column)
        squared_residual = np.square(
            column - self.usage(self.members, coefficients)
        ).sum()
        if squared_residual < _TOLERANCE or size == self._n_lengths:
            return False
        self._inverse[size, :] = self._inverse[:, size] = 0
        self._update(np.append(coefficients, -1), 1 / squared_residual)
        self.members = np.append(self.members, pattern_id)
        return True

    def remove(self, index: int) -> None:
        """Remove the active pattern at ``index``, replacing it with the last one."""
        last = len(self.members) - 1
        self._update(
            self._inverse[index, : last + 1].copy(), -1 / self._inverse[index, index]
        )
        self._inverse[index, :] = self._inverse[last, :]
        self._inverse[:, index] = self._inverse[:, last]
        self.members = _remove_at(self.members, index)

    def _update(self, vector: np.ndarray, factor: float) -> None:
        nonzero = np.flatnonzero(np.abs(vector) > _TOLERANCE**2)
        self._inverse[nonzero, : len(vector)] += np.outer(
            factor * vector[nonzero], vector
        )


def _remove_at(values: np.ndarray, index: int) -> np.ndarray:
    values[index] = values[-1]
    return values[:-1]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares (NNLS).

    The active-set method selects no more patterns than there are lengths, which keeps the rounding error small.
    """
    active = _ActiveSet(patterns, len(histogram))
    repeats = np.zeros(0)
    target = histogram.astype(float)
    for _ in range(_STEPS_PER_LENGTH * len(histogram)):
        residual = target - active.usage(active.members, repeats)
        neg_gradient = (
            residual[patterns[0]] + residual[patterns[1]] + residual[patterns[2]]
        )
        if neg_gradient.max(initial=0) <= _TOLERANCE * target.max() or not active.add(
            neg_gradient.argmax()
        ):
            break
        repeats = np.append(repeats, 0)
        while (solution := active.solve(target)).min(initial=0) < 0:
            negative = np.flatnonzero(solution < 0)
            step_sizes = repeats[negative] / (repeats[negative] - solution[negative])
            blocking_index = negative[step_sizes.argmin()]
            repeats = _remove_at(
                np.maximum(repeats + step_sizes.min() * (solution - repeats), 0),
                blocking_index,
            )
            active.remove(blocking_index)
        repeats = solution
    return np.bincount(active.members, repeats, patterns.shape[1])


def best_fit(histogram: np.ndarray) -> Plan:
    """Run best-fit-decreasing bin packing on a histogram, filling sequences with the same pattern in bulk."""
    capacity = len(histogram) - 1
    by_free_space: list[Plan] = [Counter() for _ in range(capacity)] + [
        Counter({(): int(histogram.sum())})
    ]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space = next(
                space for space in range(length, capacity + 1) if by_free_space[space]
            )
            pattern, n_sequences = by_free_space[free_space].popitem()
            per_sequence = min(free_space // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            if n_filled < n_sequences:
                by_free_space[free_space][pattern] = n_sequences - n_filled
            by_free_space[free_space - per_sequence * length][
                pattern + (length,) * per_sequence
            ] += n_filled
            remaining -= n_filled * per_sequence
    return Counter(
        {
            pattern: count
            for plan in by_free_space[:capacity]
            for pattern, count in plan.items()
        }
    )


def _complete_plan(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> Plan:
    """Build a plan from floored repeat counts, capped by the available pieces, and pack the residual by best fit."""
    remaining, plan = histogram.copy(), Counter()
    # Long pieces fit into the fewest patterns, so allocate their patterns first.
    for pattern_id in np.flatnonzero(repeats >= 1)[::-1]:
        pattern = tuple(length for length in patterns[:, pattern_id].tolist() if length)
        count = int(
            min(
                repeats[pattern_id],
                *(remaining[length] // pattern.count(length) for length in pattern),
            )
        )
        np.subtract.at(remaining, list(pattern), count)
        plan[pattern] = count
    return plan + best_fit(remaining)


def plan_packing(histogram: np.ndarray) -> Plan:
    """Return a plan that covers the histogram exactly, using the rounding of the NNLS fit with the fewest sequences."""
    patterns = enumerate_full_patterns(histogram)
    repeats = fit_repeats(patterns, histogram)
    return min(
        (
            _complete_plan(patterns, repeats + shift, histogram)
            for shift in _ROUNDING_SHIFTS
        ),
        key=Counter.total,
    )
