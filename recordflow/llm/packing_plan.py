"""Build a sequence packing plan from a histogram of piece lengths.

Uses non-negative least squares packing (Krell et al., 2021): enumerate the combinations of up to
three lengths that fill a window exactly, solve for the repeat counts that best match the histogram,
round them, and pack the remainder greedily. Runtime and plan size depend on the window size, not on
the corpus size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_MAX_ROUNDS = 30
_STEPS_PER_ROUND = 150
# A combination enters the working set only if the summed residual of its lengths exceeds this.
_MIN_SHORTFALL = 0.05


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences, with ``copies[length]`` pieces of each length."""

    copies: Counter[int]
    repeats: int


def plan_packing(histogram: Mapping[int, int], window: int) -> list[PackingPattern]:
    """Return patterns of at most ``window`` tokens that together cover ``histogram`` exactly."""
    remaining = np.zeros(window + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    combinations = find_exact_fit_combinations(remaining > 0, window)
    repeats = solve_repeats(combinations, remaining)

    patterns = []
    selected = np.flatnonzero(repeats >= 0.5)
    for index in selected[np.argsort(-repeats[selected], kind="stable")]:
        copies = Counter(length for length in combinations[index].tolist() if length)
        patterns.append(
            _allocate_pattern(remaining, copies, at_most=int(repeats[index] + 0.5))
        )
    patterns.extend(_pack_greedily(remaining, window))
    return [pattern for pattern in patterns if pattern.repeats]


def find_exact_fit_combinations(present: np.ndarray, window: int) -> np.ndarray:
    """Return all triples ``a <= b <= c`` of ``present`` lengths that sum to ``window``.

    A length of 0 marks an unused slot.
    """
    usable = present.copy()
    usable[0] = True
    blocks = []
    for a in np.flatnonzero(usable[: window // 3 + 1]):
        b = np.arange(a, (window - a) // 2 + 1)
        b = b[usable[b] & usable[window - a - b]]
        blocks.append(np.column_stack([np.full_like(b, a), b, window - a - b]))
    return np.concatenate(blocks)


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts of ``combinations`` that best fit ``histogram``.

    There are about 350,000 combinations for 2,048 lengths, so a dense solution would round to zero.
    To keep it sparse, each round adds the combinations with the steepest gradient to a working set
    and prunes those that drop to zero, until no other combination would improve the fit.
    """
    repeats = np.zeros(len(combinations))
    for _ in range(_MAX_ROUNDS):
        working_set = np.flatnonzero(repeats)
        residual = _residual(combinations[working_set], repeats[working_set], histogram)
        shortfall = residual[combinations].sum(axis=1)
        candidates = _steepest_per_length(combinations, shortfall, len(histogram))
        if not len(candidates):
            break
        working_set = np.union1d(working_set, candidates)
        repeats[working_set] = _run_gradient_descent(
            combinations[working_set], repeats[working_set], histogram
        )
    return repeats


def _residual(
    combinations: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    weights = np.repeat(repeats, combinations.shape[1])
    residual = histogram - np.bincount(combinations.ravel(), weights, len(histogram))
    residual[0] = 0
    return residual


def _steepest_per_length(
    combinations: np.ndarray, shortfall: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return the distinct indices of the combinations with the largest shortfall per length."""
    candidates = np.flatnonzero(shortfall > _MIN_SHORTFALL)
    max_shortfall = np.zeros(num_bins)
    best_indices = np.full(num_bins, -1)
    for lengths in combinations[candidates].T:
        np.maximum.at(max_shortfall, lengths, shortfall[candidates])
        is_best = shortfall[candidates] == max_shortfall[lengths]
        best_indices[lengths[is_best]] = candidates[is_best]
    return np.unique(best_indices[best_indices >= 0])


def _run_gradient_descent(
    combinations: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent.

    The step size is smaller where many combinations share a length.
    """
    length_counts = np.bincount(combinations.ravel(), minlength=len(histogram))
    length_counts[0] = 0
    step_size = 1 / length_counts[combinations].sum(axis=1)
    lookahead = repeats
    for iteration in range(_STEPS_PER_ROUND):
        shortfall = _residual(combinations, lookahead, histogram)[combinations].sum(
            axis=1
        )
        previous = repeats
        repeats = np.maximum(lookahead + step_size * shortfall, 0)
        lookahead = repeats + iteration / (iteration + 3) * (repeats - previous)
    return repeats


def _allocate_pattern(
    remaining: np.ndarray, copies: Counter[int], at_most: int
) -> PackingPattern:
    """Allocate up to ``at_most`` repeats of a combination, decrementing ``remaining`` in place."""
    repeats = min(
        at_most, *(int(remaining[length]) // count for length, count in copies.items())
    )
    for length, count in copies.items():
        remaining[length] -= count * repeats
    return PackingPattern(copies, repeats)


def _pack_greedily(remaining: np.ndarray, window: int) -> Iterator[PackingPattern]:
    """Repeatedly pack the longest remaining piece with the pieces that best fill its window."""
    while remaining.any():
        longest = int(np.flatnonzero(remaining)[-1])
        available = remaining.copy()
        available[longest] -= 1
        copies = Counter([longest, *_find_best_fit(available, window - longest)])
        yield _allocate_pattern(remaining, copies, at_most=int(remaining[longest]))


def _find_best_fit(available: np.ndarray, capacity: int) -> Iterator[int]:
    """Yield the available lengths with the largest sum up to ``capacity``, preferring long ones."""
    # Subset-sum bitset: bit n of `sums` is set if a subset of the pieces seen so far sums to n.
    sums = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    lengths = np.flatnonzero(available[: capacity + 1])[::-1]
    for length in np.repeat(
        lengths, np.minimum(available[lengths], capacity // lengths)
    ).tolist():
        history.append((length, sums))
        sums |= (sums << length) & capacity_mask
        if sums >> capacity:
            break
    total = sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        if not previous_sums >> total & 1:
            total -= length
            yield length
