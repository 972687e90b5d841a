"""Text metrics used by the quality rules, computed in a single call per text."""

import string
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_WORDS = 3

# Byte classes. Non-ASCII bytes are treated as parts of letters.
SPACES = string.whitespace.encode()
SYMBOLS = b"#*$%&|<>"
DIGITS = string.digits.encode()
NON_LETTERS = bytes(
    byte for byte in range(128) if byte not in SPACES and not chr(byte).isalpha()
)

# Line prefixes that mark list items, and line suffixes that mark truncated previews.
BULLETS = tuple(marker.encode() for marker in ("- ", "* ", "•", "‣", "◦"))
ELLIPSES = tuple(marker.encode() for marker in ("...", "…"))


class TextMetrics(NamedTuple):
    """Counts for one text. Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored."""

    n_words: int
    word_chars: int  # code points in words
    n_symbols: int
    n_dup_lines: int  # lines that duplicate an earlier line
    n_repeat_words: int  # words covered by a repeated trigram
    n_lines: int
    n_bullet_lines: int
    n_ellipsis_lines: int
    n_letter_words: int  # words with at least one letter
    n_capital_words: int  # words with an uppercase ASCII letter and no lowercase one
    n_digits: int
    n_exclamations: int
    n_broken_chars: int  # replacement characters and NUL


def compute_text_metrics(text: str) -> TextMetrics:
    text_bytes = text.encode()
    words = text_bytes.split()
    lines = [line for line in text_bytes.split(b"\n") if line.strip()]

    def count_bytes(byte_class: bytes) -> int:
        return len(text_bytes) - len(text_bytes.translate(None, byte_class))

    return TextMetrics(
        n_words=len(words),
        word_chars=len(text) - count_bytes(SPACES),
        n_symbols=count_bytes(SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_ngram_words(words),
        n_lines=len(lines),
        n_bullet_lines=sum(line.lstrip().startswith(BULLETS) for line in lines),
        n_ellipsis_lines=sum(line.rstrip().endswith(ELLIPSES) for line in lines),
        n_letter_words=len(text_bytes.translate(None, NON_LETTERS).split()),
        n_capital_words=sum(map(bytes.isupper, words)),
        n_digits=count_bytes(DIGITS),
        n_exclamations=text.count("!"),
        n_broken_chars=text.count("�") + text.count("\0"),
    )


def text_metrics_struct(text: Column) -> Column:
    """Compute ``TextMetrics`` as a struct column of longs. The text must not be null."""
    arrow_type = pa.struct([(name, pa.int64()) for name in TextMetrics._fields])

    @F.arrow_udf(", ".join(f"{name} long" for name in TextMetrics._fields))
    def measure_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [compute_text_metrics(value.as_py()) for value in texts], arrow_type
            )

    return measure_texts(text)


def _count_repeated_ngram_words(words: list[bytes]) -> int:
    ngrams = zip(*(words[shift:] for shift in range(WINDOW_WORDS)))
    first_positions = np.fromiter(map({}.setdefault, ngrams, count()), np.int64)
    repeated_positions = np.flatnonzero(
        np.bincount(first_positions)[first_positions] > 1
    )
    return int(
        np.minimum(np.diff(repeated_positions, append=len(words)), WINDOW_WORDS).sum()
    )
