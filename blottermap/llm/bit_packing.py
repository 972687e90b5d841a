"""Shard file format for token ids: fixed-width bit-packed blocks with an index for random access.

All numbers are little-endian. The file layout is:

- data blocks of ``block_ids`` ids (the last may be shorter), at ``bits`` bits per id, least significant bit first;
- one ``BLOCK_ENTRY`` per block: its offset, size and checksum;
- one ``DOCUMENT_ENTRY`` per document: its id, token offset and token count;
- ``TRAILER``: bits, block_ids, the block, document and token counts, and ``MAGIC``.
"""

import struct
import zlib
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from blottermap.llm.tokenizing import ID_TYPE

BLOCK_IDS = 16_384
MAGIC = b"TOKBITS1"
TRAILER = "<IIQQQ8s"
BLOCK_ENTRY = np.dtype([("offset", "<i8"), ("n_bytes", "<u4"), ("crc32", "<u4")])
DOCUMENT_ENTRY = np.dtype(
    [("doc_id", "<i8"), ("lacks_id", "?"), ("start", "<i8"), ("n_tokens", "<i8")]
)

# At any bit width, 64 ids fill a whole number of 64-bit words. Ids are packed in groups of 64, vectorized across groups.
WORD_BITS = 64
WORD_TYPE = np.dtype("<u8")


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids at ``bits`` bits each, zero-padding to a multiple of 64 ids."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"The id {ids.max()} does not fit in {bits} bits")
    groups = np.pad(ids, (0, -len(ids) % WORD_BITS)).reshape(-1, WORD_BITS)
    words = np.zeros((bits, len(groups)), WORD_TYPE)
    for position, values in enumerate(groups.T.astype(WORD_TYPE, order="C")):
        word_idx, shift = divmod(position * bits, WORD_BITS)
        words[word_idx] |= values << shift
        if shift + bits > WORD_BITS:
            words[word_idx + 1] |= values >> (WORD_BITS - shift)
    return np.ascontiguousarray(words.T).tobytes()


def unpack_ids(packed: bytes, bits: int) -> np.ndarray:
    """Decode the output of ``pack_ids``. The result includes the trailing zero padding."""
    words = np.ascontiguousarray(np.frombuffer(packed, WORD_TYPE).reshape(-1, bits).T)
    ids = np.empty((WORD_BITS, words.shape[1]), ID_TYPE)
    for position in range(WORD_BITS):
        word_idx, shift = divmod(position * bits, WORD_BITS)
        values = words[word_idx] >> shift
        if shift + bits > WORD_BITS:
            values |= words[word_idx + 1] << (WORD_BITS - shift)
        ids[position] = values & ((1 << bits) - 1)
    return ids.T.ravel()


class ShardWriter:
    """Streams documents to a shard file, buffering only the index and one partial block in memory."""

    def __init__(self, stream: BinaryIO, bits: int, block_ids: int = BLOCK_IDS):
        if block_ids % WORD_BITS:
            raise ValueError(f"A block must hold a multiple of {WORD_BITS} ids")
        self.n_docs = self.n_tokens = 0
        self._stream = stream
        self._bits = bits
        self._block_ids = block_ids
        self._waiting = np.empty(0, ID_TYPE)
        self._blocks: list[tuple[int, int, int]] = []
        self._documents: list[bytes] = []

    def append(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Append documents whose token ids are concatenated in ``ids`` and delimited by ``offsets``."""
        entries = np.empty(len(doc_ids), DOCUMENT_ENTRY)
        entries["doc_id"], entries["lacks_id"] = doc_ids.fill_null(0), doc_ids.is_null()
        entries["start"], entries["n_tokens"] = self.n_tokens + offsets[:-1], np.diff(
            offsets
        )
        self._documents.append(entries.tobytes())
        self.n_docs += len(entries)
        self.n_tokens += len(ids)

        buffered = np.concatenate([self._waiting, ids])
        full_blocks, self._waiting = np.split(
            buffered, [len(buffered) - len(buffered) % self._block_ids]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        self._write_blocks(self._waiting)
        trailer_fields = (
            self._bits,
            self._block_ids,
            len(self._blocks),
            self.n_docs,
            self.n_tokens,
        )
        index = [np.array(self._blocks, BLOCK_ENTRY).tobytes(), *self._documents]
        self._stream.write(
            b"".join(index) + struct.pack(TRAILER, *trailer_fields, MAGIC)
        )

    def _write_blocks(self, ids: np.ndarray) -> None:
        packed = pack_ids(ids, self._bits)
        block_bytes = self._block_ids * self._bits // 8
        for start in range(0, len(packed), block_bytes):
            block = packed[start : start + block_bytes]
            self._blocks.append((self._stream.tell(), len(block), zlib.crc32(block)))
            self._stream.write(block)


class ShardReader:
    """Random-access reader for a shard file. It does not require Spark, so training jobs can use it directly."""

    def __init__(self, file: pa.NativeFile):
        trailer_offset = file.size() - struct.calcsize(TRAILER)
        trailer = file.read_at(struct.calcsize(TRAILER), max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(MAGIC):
            raise ValueError("This is not a complete file of token ids")
        self.bits, self._block_ids, n_blocks, n_docs, self.n_tokens, _ = struct.unpack(
            TRAILER, trailer
        )
        index_bytes = n_blocks * BLOCK_ENTRY.itemsize + n_docs * DOCUMENT_ENTRY.itemsize
        index = file.read_at(index_bytes, trailer_offset - index_bytes)
        self._blocks = np.frombuffer(index, BLOCK_ENTRY, n_blocks)
        self.documents = np.frombuffer(
            index, DOCUMENT_ENTRY, n_docs, self._blocks.nbytes
        )
        self._file = file

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``. Only the required blocks are read and verified."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"The file has {self.n_tokens} ids, not those from {start} to {stop}"
            )
        first_block, start_in_block = divmod(start, self._block_ids)
        packed = bytearray()
        for offset, n_bytes, crc32 in self._blocks[
            first_block : -(-stop // self._block_ids)
        ].tolist():
            block = self._file.read_at(n_bytes, offset)
            if zlib.crc32(block) != crc32:
                raise ValueError(f"The block at byte {offset} is damaged")
            packed += block
        return unpack_ids(packed, self.bits)[
            start_in_block : start_in_block + stop - start
        ]

    def document(self, doc_idx: int) -> np.ndarray:
        """Return the token ids of the document at the given zero-based index."""
        entry = self.documents[doc_idx]
        return self.ids(entry["start"], entry["start"] + entry["n_tokens"])
