"""Helpers that increase parallelism when individual inputs or jobs are too small to saturate the cluster."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 * 2**20


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the input size of a table scan from plan statistics, without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table scan across all cores if its files are too small to yield one split per core.

    Larger inputs are returned unchanged, so this never shuffles more than a few megabytes of input per core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimate_input_bytes(df) < cores * MIN_SPLIT_BYTES
        else df
    )


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on all items concurrently, inheriting the caller's Spark job group and scheduler pool."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
