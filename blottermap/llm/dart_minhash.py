"""Weighted MinHash signatures, based on Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020).

Each element seeds a unit-rate Poisson process of points ("darts") in the (weight, rank) plane. Darts are derived
deterministically from hashes, so they are consistent across sets. A dart hits a set if its weight is below the
element's weight in that set. Each dart hashes to one signature coordinate, which stores the minimum rank of its hits.
The probability that two sets match in a coordinate equals their weighted Jaccard similarity.

Only about ``k log k`` of the lowest-ranked hits are needed, so a signature of ``k`` coordinates costs that many darts
plus about one per element, instead of ``k`` hashes per element.
"""

import math

import numpy as np

from blottermap.llm.batches import enumerate_runs
from blottermap.llm.shingles import WeightedSets, splitmix64

SETS_PER_BATCH = 32

# CDF of the number of darts per unit area, which is Poisson with mean 1.
POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(18)])


def compute_signatures(
    sets: WeightedSets, n_coordinates: int, seed: int = 0
) -> np.ndarray:
    """Return one row of 64-bit values per set. Each encodes the rank identifying a dart, or infinity for an empty set."""
    min_ranks = np.full((len(sets), n_coordinates), np.inf)
    total_weights = sets.totals()
    pending_sets = np.flatnonzero(total_weights > 0)
    expected_hits = n_coordinates * (math.log(n_coordinates) + 2)
    while len(pending_sets):
        for batch_start in range(0, len(pending_sets), SETS_PER_BATCH):
            batch = pending_sets[batch_start : batch_start + SETS_PER_BATCH]
            run_idx, position = enumerate_runs(
                sets.bounds[batch + 1] - sets.bounds[batch]
            )
            set_idx = batch[run_idx]
            entry_idx = sets.bounds[set_idx] + position
            element_hashes = splitmix64(sets.elements[entry_idx] ^ np.uint64(seed))
            element_idx, dart_hash, rank = _generate_dart_hits(
                element_hashes,
                sets.weights[entry_idx],
                expected_hits / total_weights[set_idx],
            )
            coordinate = (_hash_to_uniform(dart_hash) * n_coordinates).astype(np.int64)
            np.minimum.at(
                min_ranks.reshape(-1),
                set_idx[element_idx] * n_coordinates + coordinate,
                rank,
            )
        pending_sets = pending_sets[np.isinf(min_ranks[pending_sets]).any(axis=1)]
        expected_hits *= 2
    return min_ranks.view(np.uint64)


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band to a join key. Keys are seeded with the band index, so all bands can share one join."""
    banded = signatures.reshape(len(signatures), n_bands, -1)
    keys = splitmix64(np.arange(n_bands, dtype=np.uint64))
    for coordinate in range(banded.shape[2]):
        keys = splitmix64(keys ^ banded[:, :, coordinate])
    return keys.view(np.int64)


def _generate_dart_hits(
    element_hashes: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, hash and rank of every dart below its element's weight and rank limit.

    Region ``n`` spans weights from ``2^n - 1`` to ``2^(n+1) - 1``, so even large weights need few regions. Each
    region is divided into unit-area cells along the rank axis.
    """
    element_idx, region = enumerate_runs(
        np.ceil(np.log2(weights + 1.0)).astype(np.int64)
    )
    width = np.exp2(region)
    region_hash = splitmix64(element_hashes[element_idx] + region.view(np.uint64))
    covered_fraction = (weights[element_idx] - (width - 1)) / width
    scaled_rank_limit = rank_limits[element_idx] * width

    region_idx, cell = enumerate_runs(np.ceil(scaled_rank_limit).astype(np.int64))
    cell_hash = splitmix64(region_hash[region_idx] + cell.view(np.uint64))
    cell_idx, dart_idx = enumerate_runs(
        np.searchsorted(POISSON_CDF, _hash_to_uniform(cell_hash))
    )
    rank_hash = splitmix64(cell_hash[cell_idx] + dart_idx.view(np.uint64))
    weight_hash = splitmix64(rank_hash)

    region_idx = region_idx[cell_idx]
    scaled_rank = cell[cell_idx] + _hash_to_uniform(rank_hash)
    is_hit = (scaled_rank < scaled_rank_limit[region_idx]) & (
        _hash_to_uniform(weight_hash) < covered_fraction[region_idx]
    )
    hit_idx = np.flatnonzero(is_hit)
    region_idx = region_idx[hit_idx]
    return (
        element_idx[region_idx],
        splitmix64(weight_hash[hit_idx]),
        scaled_rank[hit_idx] / width[region_idx],
    )


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(11)) * 2.0**-53
