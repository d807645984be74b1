"""State management for iterative algorithms with a shrinking frontier of active users.

Only users updated in the previous iteration send messages, only their receivers are read, and only
the deltas are written. Late iterations therefore shuffle and write few rows, regardless of graph size.
"""

from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithspark.plans.scratch import save_with_metrics, new_scratch_path
from kithspark.plans.sieve import BloomFilter

# Maximum number of receivers to broadcast directly. Larger sets use a Bloom filter.
BROADCAST_USERS = 500_000
# Delta segments are compacted into one when their count exceeds this limit.
MAX_PARTS = 12


class _LogSegment(NamedTuple):
    folder: str
    n_rows: int


class ChangeLog:
    """A log keyed by ``user_id`` on shared storage: a base snapshot followed by per-iteration deltas.

    ``merge_fn`` reduces any subset of the rows to an equivalent smaller set, e.g. with a sum or minimum.
    The log is compacted once the deltas outgrow the snapshot, keeping total writes proportional to the deltas.
    """

    def __init__(self, merge_fn: Callable[[DataFrame], DataFrame]):
        self._fold, self._parts = merge_fn, []

    def add(
        self, changes: DataFrame, **metric_aggs: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Append rows and return them with their metrics. The log keeps only the columns ``merge_fn`` outputs."""
        if not self._parts:
            self._reader = changes.sparkSession.read.schema(self._fold(changes).schema)
        segment, metrics = self._write(changes, **metric_aggs)
        self._parts.append(segment)
        base, *deltas = self._parts
        if sum(segment.n_rows for segment in deltas) > 2 * base.n_rows:
            self._parts = [self._write(self.current())[0]]
        elif len(deltas) > MAX_PARTS:
            self._parts = [base, self._write(self._fold(self._read(deltas)))[0]]
        return (
            changes.sparkSession.read.schema(changes.schema).parquet(segment.folder),
            metrics,
        )

    def current(self) -> DataFrame:
        """Return the merged state of all users."""
        return self._fold(self._read(self._parts))

    def about(self, messages: DataFrame, n_messages: int) -> DataFrame:
        """Return the unmerged rows for a superset of the message receivers, without a shuffle."""
        log_rows = self._read(self._parts)
        receivers = messages.select("user_id")
        if 4 * n_messages > sum(segment.n_rows for segment in self._parts):
            return log_rows
        if n_messages > BROADCAST_USERS:
            return BloomFilter(receivers, n_messages).sift(log_rows, F.col("user_id"))
        return log_rows.join(F.broadcast(receivers), "user_id", "left_semi")

    def _read(self, parts: list[_LogSegment]) -> DataFrame:
        return self._reader.parquet(*(segment.folder for segment in parts))

    @staticmethod
    def _write(
        df: DataFrame, **metric_aggs: Column
    ) -> tuple[_LogSegment, dict[str, Any]]:
        path = new_scratch_path(df.sparkSession, "changes")
        _, metrics = save_with_metrics(
            lambda observed: observed.write.parquet(path),
            df,
            n_rows=F.count("*"),
            **metric_aggs,
        )
        return _LogSegment(path, metrics["n_rows"]), metrics
