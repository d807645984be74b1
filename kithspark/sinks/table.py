"""Parquet tables that support replace, append and upsert without overwriting existing files.

Every write goes to a new subdirectory (a *part*) and is committed once Spark writes its success
marker. An interrupted write therefore leaves the table unchanged, and concurrent readers are
unaffected. Upserts are merge-on-read, so the cost of a write depends only on its own rows. A table
supports one writer at a time.

This substitutes for a table format with ``MERGE`` support, which Spark does not bundle. Jobs access
their tables only through this class, so it is the only place to change when adopting such a format.
"""

import hashlib
import re
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from kithspark.filesystem import (
    is_write_complete,
    list_names,
    writer_with_success_marker,
)
from kithspark.plans.parallel import get_shuffle_partitions
from kithspark.plans.scratch import materialize, save_with_metrics
from kithspark.plans.skew import as_list, skew_join

# Tiered compaction: this many parts covering the same number of commits are merged into one, so
# the number of parts to read grows logarithmically with the number of commits.
MERGE_FAN_IN = 8

_SUBFOLDER = re.compile(r"(\d+)-(\d+)-[0-9a-f]+-([\w.]*)")


class _CommitRange(NamedTuple):
    """A table part: a subdirectory covering commit versions ``first`` through ``last``."""

    first: int
    last: int
    label: str
    path: str


class Table:
    """A Parquet table with a declared schema. Upserts require a non-null key.

    Every write method returns the written rows, read back from disk, and accepts an optional
    ``label`` as an idempotency key. Retrying the latest write with the same label is a no-op that
    returns the original rows, which lets a restarted job apply each step exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | StructType,
        key: str | Sequence[str] = (),
        partition_by: str | Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.key = as_list(key)
        self.partition_by = as_list(partition_by)

    @staticmethod
    def label_for(*inputs: object) -> str:
        """Return a deterministic idempotency label by hashing the inputs of a write."""
        return hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``matching``."""
        return self._visible(self._combine(self._parts(), matching))

    def last_label(self) -> str | None:
        """Return the label of the latest commit, or None if the table has never been written."""
        parts = self._parts()
        return parts[-1].label if parts else None

    def last_written(self) -> DataFrame:
        """Return the rows of the latest commit. The table must have at least one commit."""
        return self._visible(self._scan(self._parts()[-1].path))

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Replace the contents of the table with ``df``."""
        return self._commit(self._conform(df), label, replacing=True)

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append rows to a table without a key."""
        if self.key:
            raise ValueError("a table with a key takes upserts, not appends")
        return self._commit(self._conform(df), label, replacing=False)

    def append_new(
        self, df: DataFrame, by: str | Sequence[str], label: str = ""
    ) -> DataFrame:
        """Append rows whose ID columns ``by`` are not yet in the table. ``df`` must be unique on ``by``."""
        if self._parts():
            by = as_list(by)
            df, id_range = save_with_metrics(
                materialize, df, least=F.min(by[0]), most=F.max(by[0])
            )
            # With increasing IDs, the range filter skips most files. Semi-joining the table to the batch,
            # rather than the reverse, lets Spark broadcast a small batch instead of shuffling the table.
            in_range = self.read().filter(
                F.col(by[0]).between(id_range["least"], id_range["most"])
            )
            df = df.join(in_range.join(df, by, "left_semi"), by, "left_anti")
        return self.append(df, label)

    def upsert(
        self, df: DataFrame, label: str = "", clear: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``df``, replacing all stored rows that have a matching key.

        Stored rows for the keys in ``clear`` are deleted even if ``df`` has no rows for those keys.
        """
        if not self.key:
            raise ValueError("a table without a key takes appends, not upserts")
        changes = self._conform(df)
        if clear is not None:
            tombstones = clear.select(*self.key, F.lit(True).alias("_cleared"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        return self._commit(changes, label, replacing=False)

    def accumulate(
        self, df: DataFrame, label: str = "", **aggregates: Column
    ) -> DataFrame:
        """Upsert one row per key, merged with the stored row using ``aggregates`` (sum by default)."""
        if self._parts():
            df = materialize(self._conform(df))
            value_cols = (name for name in self.schema.names if name not in self.key)
            grouped = df.unionByName(self.read(matching=df)).groupBy(*self.key)
            df = grouped.agg(
                *(aggregates.get(name, F.sum(name)).alias(name) for name in value_cols)
            )
        return self.upsert(df, label)

    def n_stored(self) -> int:
        """Return the number of rows a full read scans, including rows superseded by later commits."""
        return sum(self._scan(part.path).count() for part in self._parts())

    def superseded(self) -> list[str]:
        """Return the subdirectories that new readers no longer need, for a retention policy to remove."""
        parts = self._parts()
        return [
            part.path
            for part in self._subfolders()
            if parts and part not in parts and part.last < parts[-1].last
        ]

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).to(self.schema)

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter("_cleared IS NULL").select(*self.schema.names)

    def _subfolders(self) -> list[_CommitRange]:
        matches = (
            _SUBFOLDER.fullmatch(name) for name in list_names(self.spark, self.folder)
        )
        return [
            _CommitRange(
                int(match[1]), int(match[2]), match[3], f"{self.folder}/{match[0]}"
            )
            for match in matches
            if match
        ]

    def _parts(self) -> list[_CommitRange]:
        """Return the committed parts that have not been superseded, oldest first."""
        parts: list[_CommitRange] = []
        for part in sorted(
            self._subfolders(), key=lambda part: (-part.last, part.first)
        ):
            if (not parts or part.last < parts[0].first) and is_write_complete(
                self.spark, part.path
            ):
                parts.insert(0, part)
        return parts

    def _scan(self, *paths: str) -> DataFrame:
        storage_schema = StructType(
            [*self.schema, StructField("_cleared", BooleanType())]
        )
        return self.spark.read.schema(storage_schema).parquet(*paths)

    def _combine(
        self, parts: list[_CommitRange], matching: DataFrame | None = None
    ) -> DataFrame:
        """Union the parts, keeping each key's rows only from the latest part that contains it."""
        if not parts:
            return self._scan().limit(0)
        scans = [
            self._scan(part.path).withColumn("_write", F.lit(part.last))
            for part in parts
        ]
        df = reduce(DataFrame.unionByName, scans)
        if matching is not None:
            df = skew_join(df, matching.select(*self.key), self.key, "left_semi")
        if self.key and len(parts) > 1:
            # The oldest part usually holds most of the table, so exclude it from the aggregation.
            changes = df.filter(F.col("_write") > parts[0].last)
            latest_versions = changes.groupBy(*self.key).agg(
                F.max("_write").alias("_latest")
            )
            df = skew_join(df, latest_versions, self.key, "left").filter(
                "_write = nvl(_latest, _write)"
            )
        return df.drop("_write", "_latest")

    def _write(self, df: DataFrame, first: int, last: int, label: str) -> _CommitRange:
        path = f"{self.folder}/{first:08d}-{last:08d}-{uuid.uuid4().hex[:8]}-{label}"
        if self.partition_by:
            # Range partitioning gives each task few partition values, which limits the file count.
            # The row hash splits large partitions across tasks.
            hashable_cols = (name for name, dtype in df.dtypes if dtype != "variant")
            range_cols = [*self.partition_by, F.xxhash64(*hashable_cols)]
            df = df.repartitionByRange(get_shuffle_partitions(self.spark), *range_cols)
        writer_with_success_marker(df).parquet(
            path, partitionBy=self.partition_by or None
        )
        return _CommitRange(first, last, label, path)

    def _merge_small_parts(self, parts: list[_CommitRange]) -> None:
        recent_parts = parts[-MERGE_FAN_IN:]
        if (
            len(recent_parts) == MERGE_FAN_IN
            and len({part.last - part.first for part in recent_parts}) == 1
        ):
            df = self._combine(recent_parts).hint("rebalance")
            compacted_part = self._write(
                df, recent_parts[0].first, recent_parts[-1].last, recent_parts[-1].label
            )
            self._merge_small_parts([*parts[:-MERGE_FAN_IN], compacted_part])

    def _commit(self, df: DataFrame, label: str, replacing: bool) -> DataFrame:
        if not re.fullmatch(r"[\w.]*", label):
            raise ValueError(
                f"a label holds only letters, digits, '_' and '.', unlike {label!r}"
            )
        parts = self._parts()
        if label and parts and parts[-1].label == label:
            return self._visible(self._scan(parts[-1].path))
        if not replacing:
            self._merge_small_parts(parts)
        version = parts[-1].last + 1 if parts else 0
        part = self._write(df, 0 if replacing else version, version, label)
        return self._visible(self._scan(part.path))


def save_table(df: DataFrame, folder: str) -> DataFrame:
    """Replace the table in ``folder`` with ``df`` and return the rows read back from disk."""
    return Table(df.sparkSession, folder, df.schema).replace(df)
