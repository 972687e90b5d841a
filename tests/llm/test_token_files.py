import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from blottermap.llm import queries
from blottermap.llm.batches import lengths_to_offsets
from blottermap.llm.bit_packing import ShardReader, ShardWriter, pack_ids, unpack_ids
from blottermap.llm.token_files import (
    read_manifest,
    read_token_files,
    write_token_files,
)
from blottermap.llm.tokenizing import ID_TYPE, Encoder, Vocabulary
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents

FRAGMENTS = [
    *" \n\t\r,.!$|'aZé×÷ßő1_\u00a0\u0085\u2003😀語",
    "  ",
    "\n\n",
    " the",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary, end_id=0)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
@example(["one\n\n", "two \u00a0 ", "three"])
def test_per_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == [
        encode(text) + [0] for text in texts
    ]


def test_encodes_full_text_when_tokenizer_may_merge_across_words():
    bpe_vocabulary = Vocabulary.load(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    text = "Hello,  World.\nIt's 3.5"
    expected = (
        Tokenizer.from_str(bpe_vocabulary.definition)
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert Encoder(bpe_vocabulary, end_id=9).encode(pa.array([text]))[0].tolist() == [
        *expected,
        9,
    ]


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_little_endian_and_round_trips(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(0, 2**bits, 200), 2**bits - 1
    ).astype(ID_TYPE)
    packed = pack_ids(ids, bits)
    assert len(packed) == 256 * bits // 8
    assert int.from_bytes(packed, "little") == sum(
        value << index * bits for index, value in enumerate(ids.tolist())
    )
    assert unpack_ids(packed, bits)[: len(ids)].tolist() == ids.tolist()


def test_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack_ids(np.array([8], ID_TYPE), 3)


def test_shard_reader_reads_only_required_blocks_and_detects_corruption():
    ids = np.arange(1000, dtype=ID_TYPE)
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, bits=11, block_ids=128)
    writer.append(pa.array([5, 6]), ids[:300], lengths_to_offsets([1, 299]))
    writer.append(pa.array([None], pa.int64()), ids[300:], lengths_to_offsets([700]))
    writer.finish()
    content = bytearray(sink.getvalue())
    shard = ShardReader(pa.BufferReader(content))
    for start, stop in [
        (0, 0),
        (0, 1000),
        (127, 129),
        (128, 256),
        (999, 1000),
        (1000, 1000),
    ]:
        assert shard.ids(start, stop).tolist() == list(range(start, stop))
    assert shard.document(1).tolist() == list(range(1, 300))

    content[0] ^= 1
    assert shard.document(2).tolist() == list(range(300, 1000))
    with pytest.raises(ValueError, match="damaged"):
        shard.document(0)
    with pytest.raises(ValueError, match="not a complete file"):
        ShardReader(pa.BufferReader(content[:-1]))


def test_edge_case_documents_round_trip_in_doc_id_order(
    spark, tmp_path, vocabulary, encode
):
    path = tmp_path / "token files"
    write_token_files(
        documents(spark, EDGE_CASE_DOCUMENTS), str(path), vocabulary, shard_tokens=2_000
    )
    (path / "shard-000000-000-lost.bin").write_bytes(
        b"left by a task that did not finish"
    )
    rows = read_token_files(spark, str(path)).orderBy("start").collect()

    expected = Counter(
        (doc_id, np.array(encode(text) + [0], ID_TYPE).tobytes())
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    )
    assert Counter((row.doc_id, bytes(row.ids)) for row in rows) == expected
    assert [row.doc_id for row in rows] == [
        -(2**63),
        1,
        2,
        3,
        4,
        5,
        5,
        5,
        7,
        2**63 - 1,
        None,
        None,
        None,
    ]
    assert [row.start for row in rows] == lengths_to_offsets(
        [row.n_tokens for row in rows]
    )[:-1].tolist()
    shards = read_manifest(spark, str(path)).collect()
    assert (
        len(shards) > 1
        and ShardReader(pa.OSFile(str(path / shards[0].file_name))).bits == 16
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, []), str(path), vocabulary)


def test_empty_input_round_trips(spark, tmp_path, vocabulary):
    write_token_files(documents(spark, []), str(tmp_path), vocabulary)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_query_matches_tokenizer_on_sample_data(spark, data_dir, encode):
    start, expected = 0, []
    for doc in (
        pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array(encode(doc["text"]) + [0], ID_TYPE)
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.packed_token_ids(spark, data_dir).collect()))
        == expected
    )
