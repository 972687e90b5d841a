"""Small sample tables for tests. All texts are synthetic."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that collide with the operators' internal columns or that need quoting.
CLASHING_NAMES = (
    "row row_key row_no size copies kept keep_id recipe chunks words node content measures n_words failure_bits ids "
    "length piece offset tie key weight target calls position directory license host rule n_chars _lane _bucket a.b"
).split()


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a DataFrame with three partitions and an extra column for each of ``CLASHING_NAMES``."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
    extra_columns = [
        F.lit(f"own {name}").alias(name)
        for name in CLASHING_NAMES
        if name not in struct_type.names
    ]
    return df.select("*", *extra_columns).repartition(3)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples of id, text and an optional source."""
    return table(spark, rows, "doc_id long, text string, source string")


def prose(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdeéfghiklmnoprstuß", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def replace_words(text: str, n_edits: int, seed: object) -> str:
    """Replace ``n_edits`` randomly chosen words in the text."""
    words = text.split(" ")
    for index in random.Random(str(seed)).sample(range(len(words)), n_edits):
        words[index] = prose((seed, index), 1)
    return " ".join(words)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


EDGE_CASE_DOCUMENTS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n\x0b\x0c\r", "a"),
    (4, "one", "b"),
    (5, prose("twice", 80), "b"),
    (5, prose("twice", 80), "b"),
    (5, prose("same id", 70), None),
    (None, prose("twice", 80), "a"),
    (None, prose("no id", 60), "é"),
    (None, None, None),
    (-(2**63), "naïve 日本語 😀\u00a0x\u2003y <|endoftext|> \x00 it's", "b"),
    (2**63 - 1, prose("very long", 60_000), "a"),
    (7, "語" * 40_000, "b"),
]
