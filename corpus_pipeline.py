"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the full output of the previous stage, and the input table directory. Every stage but
the last returns unmodified input rows and preserves all columns, whatever their names. Texts are never truncated,
null is treated as empty text, and every stage accepts an empty table.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blottermap.llm import exact_dedup, mixing, near_dedup, packing, quality_rules
from blottermap.llm.corpus import read_table
from blottermap.llm.tokenizing import Vocabulary
from blottermap.session import build_session
from blottermap.storage.scratch import write_scratch_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including those with no words. Does not deduplicate."""
    return quality_rules.drop_low_quality(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest ``doc_id`` (nulls last), or just one if rows tie."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, chosen by the same rule as in ``drop_copies``."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target word count. Copies keep their ``doc_id``."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece of each document, duplicates included, with its token ids, checksum and position."""
    return packing.pack_documents(docs, Vocabulary.load()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Turn the documents of a folder into training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="new Parquet folder, which gets one row per sequence"
    )
    args = parser.parse_args(argv)
    packing.assemble_sequences(run(build_session(), args.tables)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
