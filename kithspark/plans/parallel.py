"""Helpers for partition sizing, task parallelism and concurrent Spark actions."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, nullcontext
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession

from kithspark.plans.settings import holding

ROWS_PER_PARTITION = 50_000
# Maximum number of narrow rows one task should sort or count, and their approximate shuffle size.
ROWS_PER_TASK = 1_000_000
SHUFFLE_BYTES_PER_TASK = "12m"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count for ``n_rows`` rows: the session setting, or fewer for small inputs.

    The minimum is 2, because a join would reshuffle a single partition instead of reusing it.
    """
    return max(2, min(get_shuffle_partitions(spark), n_rows // ROWS_PER_PARTITION))


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition input with few rows per key before steps that expand it and then group by the keys.

    The partition count is explicit because AQE would coalesce partitions based on the small input size.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks needed for ``n_rows`` narrow rows, with at least one per core."""
    return max(n_rows // ROWS_PER_TASK, spark.sparkContext.defaultParallelism)


def blocks_for(spark: SparkSession, n_rows: int) -> int:
    """Return the block count for ``n_rows`` narrow rows: a multiple of the core count, or fewer for small inputs."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        2,
        min(
            cores * math.ceil(n_rows / ROWS_PER_TASK / cores),
            n_rows // ROWS_PER_PARTITION,
        ),
    )


def group_by_partition_id(
    df: DataFrame, partition_id_col: str, n_groups: int
) -> GroupedData:
    """Group by a 0-based integer column. Unlike hash partitioning, this gives each group its own task."""
    return df.repartitionById(n_groups, partition_id_col).groupBy(partition_id_col)


def scale_tasks_for_rows(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager[None]:
    """Return a context manager that scales the task count with ``n_rows`` narrow rows to bound task size.

    Spark sizes tasks by compressed input size, which is a poor estimate for steps that expand the data.
    Only actions inside the context are affected. This is a no-op if one task per core is enough.
    """
    n_tasks = n_rows // ROWS_PER_TASK
    if n_tasks <= spark.sparkContext.defaultParallelism:
        return nullcontext()
    settings = {
        "spark.sql.shuffle.partitions": str(
            max(n_tasks, get_shuffle_partitions(spark))
        ),
        "spark.sql.files.minPartitionNum": str(n_tasks),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_BYTES_PER_TASK,
    }
    return holding(spark, settings)


def ensure_parallelism(scan_df: DataFrame) -> DataFrame:
    """Ensure a file scan has at least one partition per core before it is tokenized or exploded.

    Large inputs already have enough splits and are returned unchanged. Pass only DataFrames read
    directly from files: getting the partition count of any other plan would execute its shuffles.
    """
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(cores)
        if scan_df.rdd.getNumPartitions() < cores
        else scan_df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions run to completion before the first failure, if any, is raised.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]
