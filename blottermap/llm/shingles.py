"""Represent texts as weighted sets of word shingles."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from blottermap.llm.batches import lengths_to_offsets, enumerate_runs


@dataclass(frozen=True)
class WeightedSets:
    """A flattened batch of sets: the elements and weights of set ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owners(self) -> np.ndarray:
        """Return the index of the set that each element belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.bincount(self.owners(), self.weights, len(self))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash, using the constants of the SplitMix64 generator."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def weighted_shingles(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Return the sorted 64-bit hashes and the weights of each text's shingles of ``shingle_size`` words.

    Texts are lowercased and split on ASCII whitespace. A null, empty or too short text yields a single shingle.
    A shingle that occurs ``n`` times has weight ``2n / (n + 1)``. The weight saturates, so repeats count but one
    heavily repeated phrase cannot make unrelated texts look similar.
    """
    trimmed = pc.ascii_trim_whitespace(pc.utf8_lower(texts.fill_null("")))
    word_lists = pc.ascii_split_whitespace(trimmed)
    words = word_lists.flatten().dictionary_encode()
    distinct_words = words.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )

    n_words = word_lists.value_lengths().to_numpy()
    text_offsets = lengths_to_offsets(np.maximum(n_words, shingle_size))
    text_indices, word_positions = enumerate_runs(n_words)
    padded = np.zeros(text_offsets[-1] + shingle_size, np.uint64)
    padded[text_offsets[text_indices] + word_positions] = word_hashes[
        words.indices.to_numpy()
    ]
    hashes = np.zeros(text_offsets[-1], np.uint64)
    for shift in range(shingle_size):
        hashes = splitmix64(hashes ^ padded[shift : shift + len(hashes)])

    n_shingles = np.diff(text_offsets) - (shingle_size - 1)
    shingles = np.concatenate(
        [
            np.sort(hashes[start : start + n])
            for start, n in zip(text_offsets, n_shingles)
        ]
    )
    set_offsets = lengths_to_offsets(n_shingles)
    is_run_start = np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
    is_run_start[set_offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    counts = np.diff(run_starts)
    return WeightedSets(
        shingles[run_starts[:-1]],
        2 * counts / (counts + 1),
        np.searchsorted(run_starts, set_offsets),
    )


def weighted_jaccard(left: WeightedSets, right: WeightedSets) -> np.ndarray:
    """Return the weighted Jaccard similarity of each pair of sets: sum of min weights over sum of max weights."""
    left_set_ids = left.owners()
    _, left_idx, right_idx = np.intersect1d(
        left.elements + left_set_ids.astype(np.uint64),
        right.elements + right.owners().astype(np.uint64),
        assume_unique=True,
        return_indices=True,
    )
    overlap = np.bincount(
        left_set_ids[left_idx],
        np.minimum(left.weights[left_idx], right.weights[right_idx]),
        len(left),
    )
    return overlap / (left.totals() + right.totals() - overlap)
