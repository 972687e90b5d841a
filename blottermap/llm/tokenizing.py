"""Encode texts as token ids with the ``tokenizers`` library."""

import codecs
import json
import os
import re
import string
import struct
from collections.abc import Collection
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from blottermap.llm.batches import to_binary_array, flatten_to_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Token ids are passed between operators as binary values that hold little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

ENCODE_BATCH_BYTES = 4 * 2**20
MAX_CACHED_WORDS = 400_000
MAX_CACHED_WORD_BYTES = 64

# Byte-to-Unicode mapping of byte-level BPE: printable bytes map to themselves, the rest in order from U+0100.
UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_CHARACTERS = "".join(
    chr(0x100 + UNPRINTABLE.index(byte) if byte in UNPRINTABLE else byte)
    for byte in range(256)
)
LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition. It is serialized with the tasks, so its file need not exist on the executors."""

    definition: str

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Read a ``tokenizers`` JSON file, defaulting to the byte-level BPE in the ``TOKENIZER_DIR`` directory."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_text(encoding="utf-8")
        )

    def largest_id(self) -> int:
        return max(Tokenizer.from_str(self.definition).get_vocab().values())


class Encoder:
    """Encodes full texts within one task, without padding, truncation or added special tokens.

    Byte-level BPE never merges across words, so each distinct word is tokenized once and its ids are cached. This
    gives the same ids several times faster. Other tokenizers receive the texts unsplit. As in the library itself,
    a special token that appears literally in a text is encoded as that token's id.
    """

    def __init__(self, vocabulary: Vocabulary, end_id: int):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._model = self._tokenizer.model
        definition = json.loads(vocabulary.definition)
        self._by_word = _supports_per_word_encoding(definition)
        added_token_chars = "".join(
            token["content"] for token in definition.get("added_tokens", [])
        )
        self._word_enders = set(string.punctuation + string.digits + " \n") - set(
            added_token_chars
        )
        self._end_id = end_id
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id after each text, and the offsets of the texts."""
        data, text_offsets = flatten_to_bytes(texts)
        is_split = (
            _find_word_starts(data, text_offsets, self._word_enders)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_split[text_offsets] = True
        split_offsets = np.flatnonzero(is_split)
        words = to_binary_array(data, split_offsets).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(
            [
                self._remembered.get(word) or self._encode_word(word)
                for word in distinct_words
            ],
            "large_binary",
        )
        id_bytes, word_offsets = flatten_to_bytes(encoded.take(words.indices))
        offsets = (
            word_offsets[np.searchsorted(split_offsets, text_offsets)]
            // ID_TYPE.itemsize
        )
        return np.insert(
            id_bytes.view(ID_TYPE), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        if self._by_word and LATIN_WORD.fullmatch(text):
            # The pre-tokenizer would not split this word, so pass it directly to the BPE model.
            ids = [
                token.id
                for token in self._model.tokenize(
                    codecs.charmap_decode(word, None, BYTE_CHARACTERS)[0]
                )
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        if (
            len(self._remembered) < MAX_CACHED_WORDS
            and len(word) <= MAX_CACHED_WORD_BYTES
        ):
            self._remembered[word] = packed_ids
        return packed_ids


def _supports_per_word_encoding(definition: dict) -> bool:
    """Return whether every position found by ``_find_word_starts`` is guaranteed to be a token boundary."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["content"][0].isalpha()
            or set(token["content"]) & set(" \n")
            for token in definition.get("added_tokens", [])
        )
    )


def _find_word_starts(
    data: np.ndarray, text_offsets: np.ndarray, delimiters: Collection[str]
) -> np.ndarray:
    """Return a mask of the offsets, 0 to ``len(data)``, where the byte-level regex splits regardless of context."""

    def match_bytes(characters: Collection[str]) -> np.ndarray:
        lookup_table = bytes(chr(byte) in characters for byte in range(256))
        return np.frombuffer(bytearray(data).translate(lookup_table), bool)

    is_letter_start = match_bytes(string.ascii_letters)
    is_letter_end = is_letter_start.copy()
    # UTF-8 encodes À to ÿ as 0xC3 plus a continuation byte. All of them are letters except × and ÷.
    is_accented = (data[:-1] == 0xC3) & ~match_bytes("\x97\xb7")[1:]
    is_letter_start[:-1] |= is_accented
    is_letter_end[1:] |= is_accented
    # The start of a text must not affect how the end of the previous text is split.
    is_letter_start[text_offsets[text_offsets < len(data)]] = False

    is_whitespace = match_bytes(" \n")
    is_visible = (data > 0x20) & (data < 0x7F)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = (
        is_visible[:-1] & is_whitespace[1:]
        | is_letter_end[:-1] & match_bytes(delimiters)[1:]
    )
    is_word_start[1:-1] |= (data[:-1] == ord("\n")) & is_letter_start[1:]
    is_word_start[:-2] |= is_whitespace[:-1] & is_letter_start[1:]
    return is_word_start
