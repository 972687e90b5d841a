import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from blottermap.llm import queries
from blottermap.llm.best_fit import best_fit_decreasing
from blottermap.llm.packing import assemble_sequences, pack_documents
from blottermap.llm.tokenizing import ID_TYPE
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, prose


def reference_bin_fills(lengths: list[int], capacity: int) -> list[int]:
    """Return sorted bin fill levels from a naive best-fit decreasing that scans all bins for each item."""
    fills = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            index for index, fill in enumerate(fills) if fill + length <= capacity
        ]
        if candidate_bins:
            fills[max(candidate_bins, key=fills.__getitem__)] += length
        else:
            fills.append(length)
    return sorted(fills)


def expected_pieces(doc_id: int, token_ids: list[int], capacity: int) -> list[tuple]:
    ends = sorted(range(len(token_ids), 0, -capacity))
    return [
        (
            doc_id,
            piece_index,
            start,
            end - start,
            np.array(token_ids[start:end], ID_TYPE).tobytes(),
        )
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends))
    ]


def assert_best_fit(rows: list, capacity: int) -> None:
    fills = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == fills[row.sequence_id]
        fills[row.sequence_id] += row.length
    assert sorted(fills.values()) == reference_bin_fills(
        [row.length for row in rows], capacity
    )


@given(st.data())
def test_histogram_packing_matches_per_item_packing(data):
    capacity = data.draw(st.integers(1, 40))
    counts = data.draw(st.dictionaries(st.integers(1, capacity), st.integers(1, 25)))
    placements, n_bins = best_fit_decreasing(counts, capacity)
    fills, ranks = [0] * n_bins, defaultdict(list)
    for placement in placements:
        ranks[placement.length] += range(placement.first_rank, placement.end_rank)
        for index in range(placement.end_rank - placement.first_rank):
            bin_index = placement.first_bin + index // placement.per_bin
            assert (
                fills[bin_index]
                == placement.first_offset + index % placement.per_bin * placement.length
            )
            fills[bin_index] += placement.length
    assert ranks == {length: list(range(count)) for length, count in counts.items()}
    assert sorted(fills) == reference_bin_fills(
        list(Counter(counts).elements()), capacity
    )


def test_rejects_item_larger_than_bin_capacity():
    with pytest.raises(ValueError, match="between 1 and 8"):
        best_fit_decreasing({9: 1}, 8)


def test_splits_packs_and_assembles_edge_case_documents(spark, vocabulary, encode):
    docs = [
        *EDGE_CASE_DOCUMENTS,
        *((100 + n, prose(n, n % 40), None) for n in range(150)),
    ]
    docs += [(300 + extra, " a" * (255 + extra), None) for extra in (0, 1, 256)]
    packed_df = pack_documents(documents(spark, docs), vocabulary, capacity=256)
    rows = packed_df.collect()
    expected = [
        piece
        for doc_id, text, _ in docs
        for piece in expected_pieces(doc_id, encode(text) + [2], 256)
    ]
    assert Counter((*row[:4], bytes(row.ids)) for row in rows) == Counter(expected)
    assert_best_fit(rows, 256)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).collect() == []


def test_query_matches_sequential_packing_on_sample_data(spark, data_dir, encode):
    rows = queries.packed_sequences(spark, data_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for doc in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
        for piece in expected_pieces(doc["doc_id"], encode(doc["text"]) + [2], 1024)
    ]
    assert sorted(tuple(row[:5]) for row in rows) == sorted(expected)
    assert_best_fit(rows, 1024)
