"""Query planning for Hamming distance search over 64-bit fingerprints.

Uses the generalised pigeonhole principle (Qin et al., 2018): split the bits into partitions and
give each a threshold of at least -1, such that sum(threshold + 1) equals distance + 1. Any two
fingerprints within that distance are then within the threshold in at least one partition.
The plan affects only the cost of the search, never its results.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations
from math import comb

import numpy as np

FINGERPRINT_BITS = 64
# Histograms are built over partition slices of at most this many bits.
SLICE_BITS = 11
# Approximate cost of shuffling one row, measured in fingerprint comparisons.
_ROW_COST = 50.0

BitPositions = tuple[int, ...]


@dataclass(frozen=True)
class ProbePlanner:
    """Chooses per-fingerprint thresholds based on the fingerprint distribution.

    Attributes:
        histograms: fingerprint counts by value, for each slice of each partition.
    """

    partitions: Sequence[BitPositions]
    histograms: np.ndarray
    distance: int

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the thresholds of the cheapest exact search, per fingerprint and partition."""
        bits = to_bit_matrix(fingerprints)
        costs = [
            self.candidates(bits, partition)
            + _ROW_COST * _compute_hamming_ball_sizes(partition, self.distance)
            for partition in self.partitions
        ]
        return allocate_thresholds(costs)[0]

    def candidates(self, bits: np.ndarray, partition: BitPositions) -> np.ndarray:
        """Estimate the candidate count at each threshold, assuming independent slices."""
        probabilities = np.zeros((len(bits), self.distance + 1))
        probabilities[:, 0] = 1
        for bit_slice in slice_partitions([partition]):
            slice_probabilities = self._shares_by_distance[bit_slice][
                compute_slice_values(bits, bit_slice)
            ]
            for total in reversed(range(self.distance + 1)):
                probabilities[:, total] = (
                    probabilities[:, : total + 1] * slice_probabilities[:, total::-1]
                ).sum(axis=1)
        return self.histograms[0].sum() * probabilities.cumsum(axis=1)

    @cached_property
    def _shares_by_distance(self) -> dict[BitPositions, np.ndarray]:
        """The fraction of fingerprints at each Hamming distance, per slice and value."""
        tables = {}
        for bit_slice, counts in zip(
            slice_partitions(self.partitions), self.histograms
        ):
            values = np.arange(1 << len(bit_slice))
            table = np.zeros((len(values), self.distance + 1))
            for mask in generate_flip_masks(range(len(bit_slice)), self.distance):
                table[:, mask.bit_count()] += counts[values ^ mask]
            tables[bit_slice] = table / max(counts.sum(), 1)
        return tables


def allocate_thresholds(costs: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Allocate thresholds for a batch of searches by dynamic programming.

    `costs[partition][search, threshold]` covers thresholds from 0 to the distance; threshold -1
    has zero cost. Returns `thresholds[search, partition]` and the cost of each search.
    """
    num_searches, budget = costs[0].shape
    # A threshold of t uses t + 1 units of the budget, and the whole budget must be allocated.
    min_costs = np.full((num_searches, budget + 1), np.inf)
    min_costs[:, 0] = 0
    choices = []
    for cost in costs:
        options = np.full((budget + 1, num_searches, budget + 1), np.inf)
        options[0] = min_costs
        for allocated in range(1, budget + 1):
            options[allocated, :, allocated:] = (
                min_costs[:, :-allocated] + cost[:, [allocated - 1]]
            )
        choices.append(options.argmin(axis=0))
        min_costs = options.min(axis=0)
    thresholds = []
    remaining = np.full(num_searches, budget)
    for choice in reversed(choices):
        allocated = choice[np.arange(num_searches), remaining]
        thresholds.append(allocated - 1)
        remaining = remaining - allocated
    return np.stack(thresholds[::-1], axis=1), min_costs[:, budget]


def choose_partition_count(num_fingerprints: int, distance: int) -> int:
    """Return the partition count with the lowest estimated cost.

    Narrow partitions produce more candidates per probe, while wide ones need more probes.
    """

    def estimate_cost(num_partitions: int) -> float:
        width = FINGERPRINT_BITS // num_partitions
        probe_cost = _ROW_COST + num_fingerprints / 2**width
        costs = [
            probe_cost * _compute_hamming_ball_sizes(range(width), distance)[None, :]
        ] * num_partitions
        return num_partitions * _ROW_COST + allocate_thresholds(costs)[1][0]

    return min(range(1, distance + 2), key=estimate_cost)


def partition_bits_by_correlation(
    cooccurrences: np.ndarray, num_fingerprints: int, num_partitions: int
) -> list[BitPositions]:
    """Split the bits evenly, greedily adding the most correlated bit to each partition.

    Grouping correlated bits keeps the other partitions selective, so a search can allocate its
    thresholds to those.

    Args:
        cooccurrences: for each pair of bits, the number of fingerprints in which both are set.
    """
    joint = cooccurrences / max(num_fingerprints, 1)
    covariance = joint - np.outer(joint.diagonal(), joint.diagonal())
    std_products = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    is_constant = covariance.diagonal() == 0
    # Constant bits add no information, so treat them as perfectly correlated with each other.
    correlation = np.abs(covariance) / np.maximum(std_products, 1e-12)
    correlation[np.outer(is_constant, is_constant)] = 1
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for remaining in range(num_partitions, 0, -1):
        members = []
        for _ in range(len(unassigned) // remaining):
            affinity = correlation[np.ix_(unassigned, members or unassigned)].sum(
                axis=1
            )
            members.append(unassigned.pop(int(affinity.argmax())))
        partitions.append(tuple(members))
    return partitions


def slice_partitions(partitions: Sequence[BitPositions]) -> list[BitPositions]:
    """Split the partitions into slices of at most `SLICE_BITS` bits, preserving order."""
    return [
        partition[start : start + SLICE_BITS]
        for partition in partitions
        for start in range(0, len(partition), SLICE_BITS)
    ]


def compute_slice_values(bits: np.ndarray, bit_slice: BitPositions) -> np.ndarray:
    """Return the slice's integer value for each row of a `to_bit_matrix` result."""
    return bits[:, bit_slice] @ (1 << np.arange(len(bit_slice)))


def to_bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit integer into a row of bits, least significant first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )


def generate_flip_masks(bits: Sequence[int], max_flips: int) -> list[int]:
    """Return a bitmask for every subset of at most `max_flips` bits, smallest subsets first."""
    return [
        to_bitmask(subset)
        for size in range(max_flips + 1)
        for subset in combinations(bits, size)
    ]


def to_bitmask(bits: Sequence[int]) -> int:
    """Return an integer with only the given bits set."""
    return sum(1 << bit for bit in bits)


def _compute_hamming_ball_sizes(bits: Sequence[int], distance: int) -> np.ndarray:
    return np.cumsum([comb(len(bits), size) for size in range(distance + 1)])
