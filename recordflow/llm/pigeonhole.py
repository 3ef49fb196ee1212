"""Plan Hamming distance searches over 64-bit fingerprints using the general pigeonhole principle.

Split the bits into ``m`` partitions and assign thresholds of at least -1 that sum to
``distance - m + 1``. Any two fingerprints within ``distance`` are then within the threshold of at
least one partition (Qin et al., 2018). Thresholds are chosen per fingerprint, so a query can skip a
partition where its value is frequent in exchange for a larger probe radius in another.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

BITS = 64

# Each probe shuffles one row, which costs about as much as verifying this many candidates.
_PROBE_COST = 4
_CHUNK_BITS = 11


def to_bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of 64 bits, least significant first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def build_bit_mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with only ``bits`` set."""
    mask = sum(1 << int(bit) for bit in bits)
    return mask - (mask >> (BITS - 1) << BITS)


def build_flip_masks(bits: Sequence[int], radius: int) -> list[int]:
    """Return a mask for every subset of ``bits`` up to size ``radius``, smallest subsets first."""
    return [
        build_bit_mask(subset)
        for size in range(radius + 1)
        for subset in combinations(bits, size)
    ]


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, size) for size in range(radius + 1))


@dataclass(frozen=True)
class _ChunkHistogram:
    """Hamming distance histogram for a small chunk of bits.

    ``shares[i, d]`` is the fraction of fingerprints whose chunk is at distance ``d`` from the
    observed value ``values[i]``.
    """

    mask: int
    values: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(
        cls, mask: int, values: np.ndarray, counts: np.ndarray, distance: int
    ) -> _ChunkHistogram:
        order = np.argsort(values)
        values = values[order]
        frequencies = counts[order] / counts.sum()
        pairwise_distances = np.bitwise_count(
            (values[:, None] ^ values).view(np.uint64)
        )
        by_distance = [
            (pairwise_distances == d) @ frequencies for d in range(distance + 1)
        ]
        return cls(mask, values, np.column_stack(by_distance))

    def shares_around(self, fingerprints: np.ndarray) -> np.ndarray:
        return self.shares[np.searchsorted(self.values, fingerprints & self.mask)]


@dataclass(frozen=True)
class SearchPlan:
    """Bit ``partitions`` and their fixed-size statistics for a set of fingerprints."""

    distance: int
    size: int
    partitions: list[list[int]]
    chunks: list[list[_ChunkHistogram]]

    @classmethod
    def fit(
        cls,
        fingerprints_df: DataFrame,
        distance: int,
        num_partitions: int | None = None,
    ) -> SearchPlan:
        """Fit a plan on all rows of a non-empty DataFrame of distinct ``fingerprint`` values."""
        num_fingerprints = fingerprints_df.count()
        num_groups = num_partitions or choose_partition_count(
            num_fingerprints, distance
        )
        groups = group_correlated_bits(
            _bit_correlations(fingerprints_df, num_fingerprints), num_groups
        )
        return cls(
            distance,
            num_fingerprints,
            groups,
            _build_chunk_histograms(fingerprints_df, groups, distance),
        )

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the per-partition thresholds that minimise each fingerprint's estimated cost."""
        costs = []
        for bits, chunks in zip(self.partitions, self.chunks):
            probe_counts = [
                _hamming_ball_size(len(bits), radius)
                for radius in range(self.distance + 1)
            ]
            costs.append(
                self._candidates(fingerprints, chunks)
                + _PROBE_COST * np.array(probe_counts)
            )
        return allocate_thresholds(costs)

    def probes(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield batches of (``part``, ``bucket``, ``fingerprint``), one row per bucket to probe."""
        thresholds = self.thresholds(fingerprints)
        for part, bits in enumerate(self.partitions):
            for radius in np.unique(thresholds[thresholds[:, part] >= 0, part]):
                queries = fingerprints[thresholds[:, part] == radius]
                masks = np.array(build_flip_masks(bits, radius))
                buckets = ((queries & build_bit_mask(bits))[:, None] ^ masks).ravel()
                yield pa.record_batch(
                    {
                        "part": np.full(len(buckets), part, np.int32),
                        "bucket": buckets,
                        "fingerprint": np.repeat(queries, len(masks)),
                    }
                )

    def _candidates(
        self, fingerprints: np.ndarray, chunks: Sequence[_ChunkHistogram]
    ) -> np.ndarray:
        """Estimate the number of candidates within each radius, assuming independent chunks."""
        distribution = np.zeros((len(fingerprints), self.distance + 1))
        distribution[:, 0] = 1
        for chunk in chunks:
            previous, current = distribution, chunk.shares_around(fingerprints)
            distribution = np.column_stack(
                [
                    (previous[:, : d + 1] * current[:, d::-1]).sum(1)
                    for d in range(self.distance + 1)
                ]
            )
        return self.size * distribution.cumsum(axis=1)


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Return the minimum-cost valid thresholds for each row.

    Threshold ``t`` in partition ``p`` costs ``costs[p][row, t]`` and uses ``t + 1`` units of a
    ``distance + 1`` budget; -1 has no cost. Dynamic programming finds the cheapest allocation of
    each number of units across the partitions processed so far.
    """
    num_rows, budget = costs[0].shape
    min_cost = np.full((num_rows, budget + 1), np.inf)
    min_cost[:, 0] = 0
    choices = []
    for cost in costs:
        options = np.full((num_rows, budget + 1, budget + 1), np.inf)
        options[:, :, 0] = min_cost
        for allocated in range(1, budget + 1):
            options[:, allocated:, allocated] = (
                min_cost[:, :-allocated] + cost[:, [allocated - 1]]
            )
        min_cost = options.min(axis=2)
        choices.append(options.argmin(axis=2))

    remaining = np.full(num_rows, budget)
    thresholds = []
    for choice in reversed(choices):
        allocated = choice[np.arange(num_rows), remaining]
        thresholds.append(allocated - 1)
        remaining -= allocated
    return np.column_stack(thresholds[::-1])


def choose_partition_count(num_fingerprints: int, distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated search cost.

    Fewer partitions need more probes but have smaller buckets, which is cheaper for a large corpus.
    """

    def estimate_cost(num_partitions: int) -> float:
        allocations = np.array_split(np.arange(distance + 1), num_partitions)
        num_probes = sum(
            _hamming_ball_size(BITS // num_partitions, len(units) - 1)
            for units in allocations
        )
        return num_probes * (
            _PROBE_COST + num_fingerprints / 2 ** (BITS // num_partitions)
        )

    return min(range(1, distance + 2), key=estimate_cost)


def group_correlated_bits(
    correlation: np.ndarray, num_partitions: int
) -> list[list[int]]:
    """Build partitions of near-equal width by greedily adding the most correlated bit to each."""
    affinity = np.abs(correlation)
    np.fill_diagonal(affinity, 0)
    unassigned, groups = list(range(BITS)), []
    for slots in np.array_split(np.arange(BITS), num_partitions):
        group = [
            unassigned.pop(
                affinity[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < len(slots):
            group.append(
                unassigned.pop(affinity[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        groups.append(group)
    return groups


def _bit_correlations(fingerprints_df: DataFrame, num_fingerprints: int) -> np.ndarray:
    def count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_counts = np.zeros((BITS, BITS))
        for batch in batches:
            bits = to_bit_matrix(batch["fingerprint"].to_numpy()).astype(np.float64)
            pair_counts += bits.T @ bits
        yield pa.record_batch(
            {"cell": np.arange(pair_counts.size), "both": pair_counts.ravel()}
        )

    partial_counts_df = fingerprints_df.select("fingerprint").mapInArrow(
        count_bit_pairs, "cell long, both double"
    )
    totals = (
        partial_counts_df.groupBy("cell")
        .agg(F.sum("both").alias("both"))
        .toArrow()
        .sort_by("cell")
    )
    joint_probs = totals["both"].to_numpy().reshape(BITS, BITS) / num_fingerprints
    bit_probs = np.diag(joint_probs)
    stddev = np.sqrt(np.maximum(bit_probs * (1 - bit_probs), 1e-12))
    return (joint_probs - np.outer(bit_probs, bit_probs)) / np.outer(stddev, stddev)


def _build_chunk_histograms(
    fingerprints_df: DataFrame, groups: list[list[int]], distance: int
) -> list[list[_ChunkHistogram]]:
    """Build an exact histogram of at most ``2 ** _CHUNK_BITS`` values for each partition chunk."""
    masks = [
        [
            build_bit_mask(bits[i : i + _CHUNK_BITS])
            for i in range(0, len(bits), _CHUNK_BITS)
        ]
        for bits in groups
    ]
    all_masks = lit([mask for group in masks for mask in group]).cast("array<bigint>")
    counts_df = (
        fingerprints_df.select("fingerprint", explode(all_masks).alias("mask"))
        .groupBy("mask", col("fingerprint").bitwiseAND(col("mask")))
        .count()
    )
    row_masks, values, counts = (
        array.to_numpy() for array in counts_df.toArrow().columns
    )

    def build_histogram(mask: int) -> _ChunkHistogram:
        return _ChunkHistogram.of(
            mask, values[row_masks == mask], counts[row_masks == mask], distance
        )

    return [list(map(build_histogram, group)) for group in masks]
