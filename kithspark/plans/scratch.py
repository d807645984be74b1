"""Materialization of intermediate results on shared storage so that they survive executor loss.

All data is written under ``spark.checkpoint.dir``. The setting is required except in local
mode, which falls back to a temporary directory.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from kithspark.filesystem import remove_temp_folder
from kithspark.plans.parallel import run_concurrently
from kithspark.plans.settings import holding

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _lock:
        checkpoint_dir = sc.getCheckpointDir()
        root_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if not root_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            root_dir = tempfile.mkdtemp(prefix="kithspark-")
        if not checkpoint_dir:
            sc.setCheckpointDir(root_dir)
    return root_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage without creating it."""
    parent_dir = _scope.get() or f"{_get_scratch_root(spark)}/kithspark"
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside the context on exit.

    Results are read lazily from those directories, so they must be written or collected before it exits.
    """
    scope_dir = new_scratch_path(spark, "scope")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        remove_temp_folder(spark, scope_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch Parquet files and read it back for reuse by downstream steps.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark accurate size statistics
    for choosing a join strategy. Upstream shuffle files are deleted immediately, so a multi-step job
    does not accumulate them while waiting for garbage collection on the driver.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    with holding(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint. Cheaper than :func:`materialize` for data read in full."""
    _get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def save_with_metrics(
    save_fn: Callable[[DataFrame], DataFrame], rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Save the DataFrame with ``save_fn`` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    saved_df = save_fn(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return saved_df, observation.get
