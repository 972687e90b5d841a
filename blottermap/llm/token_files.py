"""Read and write a tokenized corpus as a directory of bit-packed shard files and an ordered manifest.

Each task attempt writes uniquely named files, and Spark commits the manifest. A lost executor therefore leaves at
most orphan files, and a directory without a manifest is never treated as a corpus.
"""

import re
from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blottermap.llm.batches import to_binary_array, slice_batches, lengths_to_offsets
from blottermap.llm.bit_packing import ShardReader, ShardWriter
from blottermap.llm.corpus import string_or_empty
from blottermap.llm.tokenizing import ENCODE_BATCH_BYTES, Encoder, Vocabulary
from blottermap.storage.files import HadoopDirectory

END_ID = 0
SHARD_TOKENS = 2**28
READ_TOKENS = 2**19
MANIFEST_SCHEMA = "part long, number long, file_name string, n_docs long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int = END_ID,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each full text, append ``end_id`` and write the ids to a new directory in ascending ``doc_id`` order.

    Token ids use the minimum bit width that fits the vocabulary. A shard is closed once it reaches ``shard_tokens``
    tokens, and documents never span shards. A null or empty text encodes to just the end id. Rows with a null
    ``doc_id`` sort last, and rows with a duplicate ``doc_id`` are all written, ordered by text hash. Extra columns may
    have any name, and empty input produces an empty manifest.
    """
    bit_width = max(vocabulary.largest_id(), end_id, 1).bit_length()
    uri = HadoopDirectory(docs.sparkSession, path).uri()

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, directory = _resolve_filesystem(uri)
        file_system.create_dir(directory)
        partition_id = TaskContext.get().partitionId()
        encoder = Encoder(vocabulary, end_id)
        slices = slice_batches(batches, min(ENCODE_BATCH_BYTES, shard_tokens))
        for shard_index, first_batch in enumerate(slices):
            file_name = f"shard-{partition_id:06d}-{shard_index:03d}-{uuid4().hex}.bin"
            with file_system.open_output_stream(f"{directory}/{file_name}") as stream:
                writer = ShardWriter(stream, bit_width)
                for batch in chain([first_batch], slices):
                    writer.append(batch["doc_id"], *encoder.encode(batch["text"]))
                    if writer.n_tokens >= shard_tokens:
                        break
                writer.finish()
            counts = {"n_docs": [writer.n_docs], "n_tokens": [writer.n_tokens]}
            yield pa.record_batch(
                {
                    "part": [partition_id],
                    "number": [shard_index],
                    "file_name": [file_name],
                }
                | counts
            )

    texts = docs.select(
        F.col("doc_id").cast("long"),
        string_or_empty("text").alias("text"),
        F.xxhash64("text").alias("tie"),
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "tie"]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_texts.mapInArrow(write_shards, MANIFEST_SCHEMA).write.parquet(
        f"{path}/manifest"
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per shard file, adding ``first_token``, the total token count of all preceding shards."""
    shards = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("part", "number"))
    return shards.withColumn("first_token", cumulative_tokens - F.col("n_tokens"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: ``doc_id``, global token offset ``start``, ``n_tokens`` and 32-bit ``ids``."""
    uri = HadoopDirectory(spark, path).uri()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, directory = _resolve_filesystem(uri)
        for manifest_entry in chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with file_system.open_input_file(
                f"{directory}/{manifest_entry['file_name']}"
            ) as file:
                yield from _read_documents(
                    ShardReader(file), manifest_entry["first_token"]
                )

    shards = read_manifest(spark, path).repartition(
        4 * spark.sparkContext.defaultParallelism
    )
    return shards.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_documents(reader: ShardReader, shard_offset: int) -> Iterator[pa.RecordBatch]:
    batch_indices = reader.documents["start"] // READ_TOKENS
    for entries in np.split(
        reader.documents, np.flatnonzero(np.diff(batch_indices)) + 1
    ):
        start = entries["start"][0]
        offsets = lengths_to_offsets(entries["n_tokens"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    entries["doc_id"].copy(), mask=entries["lacks_id"].copy()
                ),
                "start": entries["start"] + shard_offset,
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(reader.ids(start, start + offsets[-1]), offsets),
            }
        )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a URI, mapping Hadoop's ``s3a`` and ``s3n`` schemes to ``s3``."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
