"""Best-fit decreasing on a length histogram, based on Ding et al., "Fewer Truncations Improve Language Modeling".

Items of equal length are interchangeable, as are bins with equal free space. The bin packing for a corpus therefore
depends only on the item count per length, and costs the same for a thousand items as for a trillion.
"""

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assignment of items of one ``length``, ranked in ``[first_rank, end_rank)``, to bins starting at ``first_bin``.

    Each bin receives ``per_bin`` items, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_bin: int
    per_bin: int
    first_offset: int


class OpenBins:
    """Bin ranges indexed by free space. A segment tree tracks the maximum free space in each subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, bins: range) -> None:
        if free_space and bins:
            self._runs[free_space].append(bins)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fitting ``(free_space, bins)`` for ``length`` in logarithmic time. Return None if nothing fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        bins = self._runs[free_space].pop()
        self._update(free_space)
        return free_space, bins

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[Placement], int]:
    """Return the placements and number of bins, given item counts by length (1 to ``capacity``).

    Each length adds at most three bin ranges, and a bin holds fewer than ``sqrt(2 * capacity)`` distinct lengths.
    Capacity alone therefore bounds the number of placements: for 1,024, at most 140,000 and typically about 2,000.
    """
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"Lengths must be between 1 and {capacity}")
    open_bins = OpenBins(capacity)
    placements = []
    n_bins = 0
    for length in sorted(counts, reverse=True):
        n_placed = 0
        while n_remaining := counts[length] - n_placed:
            new_bins = range(
                n_bins, n_bins + max(1, n_remaining // (capacity // length))
            )
            free_space, bins = open_bins.take_tightest(length) or (capacity, new_bins)
            n_bins = max(n_bins, bins.stop)
            # A bin that just received an item remains the best fit until items of this length no longer fit.
            per_bin = min(free_space // length, n_remaining)
            used_bins = bins[: n_remaining // per_bin]
            end_rank = n_placed + len(used_bins) * per_bin
            placements.append(
                Placement(
                    length,
                    n_placed,
                    end_rank,
                    used_bins.start,
                    per_bin,
                    capacity - free_space,
                )
            )
            open_bins.add(free_space - per_bin * length, used_bins)
            open_bins.add(free_space, bins[len(used_bins) :])
            n_placed = end_rank
    return placements, n_bins
