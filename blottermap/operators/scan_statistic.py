"""Space-time scan statistic centered on one zone (Kulldorff, "Prospective time periodic geographical disease
surveillance using a scan statistic", 2001). Arrays have one row per candidate zone group, from the zone alone to the
zone with all its neighbors, and one column per month.

A score is the log-likelihood ratio against ``MIN_EXCESS`` times the baseline, which keeps slight misfit from becoming
significant on large datasets. The peak month is excluded so that a single large case is not flagged as a hotspot.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

MIN_EXCESS = 1.1


class Cluster(NamedTuple):
    """A cluster of the ``zone_count`` nearest zones, spanning month indices ``first`` to ``last`` inclusive."""

    kind: str
    zone_count: int
    first: int
    last: int
    score: float


def scan(
    observed: np.ndarray, expected: np.ndarray, typical: np.ndarray, min_score: float
) -> Iterator[Cluster]:
    """Yield the best non-overlapping emerging clusters, then the best persistent cluster in the remaining months."""
    scores, groups = _best_groups_by_window(observed, np.maximum(expected, typical))
    is_unassigned = np.ones(observed.shape[1], bool)
    while scores.max() >= min_score:
        first, last = np.unravel_index(scores.argmax(), scores.shape)
        yield Cluster(
            "emerging", groups[first, last] + 1, first, last, scores[first, last]
        )
        scores[: last + 1, first:], is_unassigned[first : last + 1] = 0, False

    if is_unassigned.any():
        counts = observed[:, is_unassigned]
        baseline = expected[:, is_unassigned]
        peak_idx = np.arange(len(counts)), (counts - baseline).argmax(axis=1)
        scores = _score(
            counts.sum(axis=1) - counts[peak_idx],
            baseline.sum(axis=1) - baseline[peak_idx],
        )
        if scores.max() >= min_score:
            yield Cluster(
                "persistent",
                scores.argmax() + 1,
                0,
                len(is_unassigned) - 1,
                scores.max(),
            )


def _best_groups_by_window(
    observed: np.ndarray, baseline: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest score and its group's row index for each (first month, last month) window."""
    n_months = observed.shape[1]
    scores = np.zeros((n_months, n_months))
    groups = np.zeros((n_months, n_months), int)
    stacked = np.stack([observed, baseline])
    peaks = stacked
    nonpeak_sums = np.zeros_like(stacked)
    for offset in range(1, n_months):
        # Extend each window by one month. Add that month or the previous peak, whichever has less excess, to the sums.
        month = stacked[..., offset:]
        peaks = peaks[..., :-1]
        is_peak = month[0] - month[1] > peaks[0] - peaks[1]
        peaks, nonpeak_sums = np.where(is_peak, month, peaks), nonpeak_sums[
            ..., :-1
        ] + np.where(is_peak, peaks, month)
        group_llr = _score(*nonpeak_sums)
        first = np.arange(n_months - offset)
        scores[first, first + offset], groups[first, first + offset] = group_llr.max(
            axis=0
        ), group_llr.argmax(axis=0)
    return scores, groups


def _score(observed: np.ndarray, baseline: np.ndarray) -> np.ndarray:
    threshold = MIN_EXCESS * baseline
    ratio = np.divide(
        observed,
        threshold,
        out=np.ones_like(threshold),
        where=(observed > threshold) & (threshold > 0),
    )
    return threshold * (ratio * np.log(ratio) - ratio + 1)
