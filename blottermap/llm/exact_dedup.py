"""Exact deduplication by recipes of content-defined chunks, in built-in functions only.

A text is cut where its own words say so, and a passage therefore gives the same chunks wherever it stands. Each
distinct chunk gets a short identifier, which is verified against the chunks' bytes. A text is then its *recipe*, the
list of its identifiers, and equal recipes prove equal texts. Chunks move once, to be verified, and only after each task
has dropped its repeats. Everything later moves recipes, which are about a hundredth of the text.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blottermap.llm.corpus import (
    evaluate_once,
    string_or_empty,
    row_key,
    materialize_with_row_ids,
)
from blottermap.llm.duplicates import (
    filter_retained_rows,
    dedup_sort_key,
    with_dedup_decisions,
)

MEAN_CHUNK_WORDS = 256
SENTENCE_WORDS = 12
MAX_CHUNK_CHARS = 16_384
ID_BYTES = 16
SHA256_BYTES = 32

# Any run of ASCII white space but a lone space, which needs no replacing.
IRREGULAR_WHITESPACE = r"\s(?:\s++|(?<! ))"


def find_exact_duplicates(
    docs: DataFrame, chunk_words: int = MEAN_CHUNK_WORDS, id_bytes: int = ID_BYTES
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts of any length are equal if they are identical once each run of ASCII white space is one space. Null counts
    as empty. Of each group exactly one row is kept, also among repeated rows: that with the smallest ``doc_id``, null
    last. Other columns may have any name, and an empty table gives an empty result.
    """
    verdicts = _flag_duplicates(docs.select("doc_id", "text"), chunk_words, id_bytes)
    return verdicts.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, chunk_words: int = MEAN_CHUNK_WORDS, id_bytes: int = ID_BYTES
) -> DataFrame:
    """The rows that ``find_exact_duplicates`` keeps, unchanged and with all their columns."""
    return filter_retained_rows(docs, _flag_duplicates(docs, chunk_words, id_bytes))


def build_chunk_store(
    docs: DataFrame, chunk_words: int = MEAN_CHUNK_WORDS, id_bytes: int = ID_BYTES
) -> DataFrame:
    """Every distinct ``chunk`` with its ``chunk_id``. Together with the recipes it restores all normalized texts."""
    chunks = (
        _chunk_documents(docs, chunk_words)
        .select(F.explode_outer("chunks").alias("chunk"))
        .distinct()
    )
    return chunks.select(
        _hash_chunk(F.col("chunk"), id_bytes).alias("chunk_id"), "chunk"
    )


def recipes(
    docs: DataFrame, chunk_words: int = MEAN_CHUNK_WORDS, id_bytes: int = ID_BYTES
) -> DataFrame:
    """For every row, the ``recipe`` and the ``text_sha256`` of its normalized text."""
    return _chunk_documents(docs, chunk_words).select(
        "doc_id",
        "row_key",
        F.sha2("text", 256).alias("text_sha256"),
        F.transform("chunks", lambda chunk: _hash_chunk(chunk, id_bytes)).alias(
            "recipe"
        ),
    )


def find_collision_free_id_bytes(
    docs: DataFrame, chunk_words: int = MEAN_CHUNK_WORDS, id_bytes: int = ID_BYTES
) -> int:
    """``id_bytes``, doubled until no two different chunks of ``docs`` share an identifier."""
    while (
        not build_chunk_store(docs, chunk_words, id_bytes)
        .groupBy("chunk_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        if id_bytes >= SHA256_BYTES:
            raise RuntimeError("Two different chunks have the same SHA-256")
        id_bytes *= 2
    return id_bytes


def _flag_duplicates(docs: DataFrame, chunk_words: int, id_bytes: int) -> DataFrame:
    verified = recipes(
        docs, chunk_words, find_collision_free_id_bytes(docs, chunk_words, id_bytes)
    )
    rows = materialize_with_row_ids(verified, "row_no", "recipes")
    groups = rows.groupBy("recipe").agg(
        F.min(dedup_sort_key()).alias("keeper"), F.count("*").alias("group_size")
    )
    return with_dedup_decisions(rows, groups, "recipe")


def _chunk_documents(docs: DataFrame, chunk_words: int) -> DataFrame:
    """The normalized ``text`` of every row and its ``chunks``, of which there is at least one.

    Texts are cut between sentences, which takes one hash for many words. Only what is still too long is cut between
    words, and what has not even those at a fixed length.
    """

    def cut_further(chunks: Column, cut: Callable[[Column], Column]) -> Column:
        def parts(chunk: Column) -> Column:
            return F.when(
                F.octet_length(chunk) > MAX_CHUNK_CHARS, cut(chunk)
            ).otherwise(F.array(chunk))

        return F.flatten(F.transform(chunks, parts))

    texts = docs.select(
        "doc_id",
        row_key(docs),
        F.regexp_replace(string_or_empty("text"), IRREGULAR_WHITESPACE, " ").alias(
            "text"
        ),
    )
    chunks = _split_content_defined_chunks(
        F.col("text"), ".", max(chunk_words // SENTENCE_WORDS, 1)
    )
    chunks = cut_further(
        chunks, lambda chunk: _split_content_defined_chunks(chunk, " ", chunk_words)
    )
    chunks = cut_further(
        chunks,
        lambda chunk: F.regexp_extract_all(
            chunk, F.lit(f"(?s).{{1,{MAX_CHUNK_CHARS}}}+"), 0
        ),
    )
    return texts.withColumn("chunks", chunks)


def _split_content_defined_chunks(text: Column, separator: str, one_in: int) -> Column:
    """The text, cut before each separator at which the hash of the parts on both sides is divisible by ``one_in``."""

    def chunks_of(parts: Column) -> Column:
        def begins_chunk(place: Column) -> Column:
            return (place == 0) | (
                F.xxhash64(parts[place - 1], parts[place]) % one_in == 0
            )

        def chunks_from(starts: Column) -> Column:
            def chunk(start: Column, number: Column) -> Column:
                end = F.coalesce(F.get(starts, number + 1), F.size(parts))
                lead = F.when(start > 0, separator).otherwise("")
                return F.concat(
                    lead,
                    F.array_join(F.slice(parts, start + 1, end - start), separator),
                )

            return F.transform(starts, chunk)

        return evaluate_once(
            F.filter(F.sequence(F.lit(0), F.size(parts) - 1), begins_chunk), chunks_from
        )

    return evaluate_once(F.split(text, re.escape(separator)), chunks_of)


def _hash_chunk(chunk: Column, id_bytes: int) -> Column:
    return F.unhex(F.substring(F.sha2(chunk, 256), 1, 2 * id_bytes))
