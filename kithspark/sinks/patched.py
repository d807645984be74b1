"""Merge-on-read keyed tables that support upserts and deletes without a full rewrite.

Changes are stored in a second, small keyed table, the *patch*. It holds the current rows of every changed
record, plus a tombstone (``_stale``) for each key under which the base table still has that record. A lookup
therefore scans only the matching buckets of both tables, even when a record's key has changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithspark.plans.lookup import LookupTable, filter_by_keys
from kithspark.plans.scratch import materialize, save_with_metrics
from kithspark.plans.skew import skew_join
from kithspark.sinks.keyed import KeyedTable, validate_join_type

# Every change rewrites the patch, so compact it into the base table above this fraction of the base row count.
MAX_PATCH_RATIO = 0.25


class PatchedTable(LookupTable):
    """A keyed table with all updates from :meth:`change` applied. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._base = KeyedTable(spark, folder)
        self._patch = KeyedTable.find(spark, self._patch_folder())
        self.key = self._base.key

    def change(self, record_ids: DataFrame, updates: DataFrame) -> None:
        """Replace all stored rows of the records in ``record_ids`` with ``updates``.

        ``record_ids`` must have a single column, which must exist in the table and be the same in every
        call. Each row in ``updates`` must belong to one of those records. A record with no rows in
        ``updates`` is deleted, though its old files stay on disk. The operation is atomic and idempotent.
        """
        (id_col,) = record_ids.columns
        record_ids, metrics = save_with_metrics(
            materialize, record_ids.dropna().distinct(), n=F.count("*")
        )
        if not metrics["n"]:
            return
        stale_rows = filter_by_keys(self._base.whole(), id_col, record_ids)
        tombstones = stale_rows.select(
            self.key, F.struct(id_col).alias("_stale")
        ).distinct()
        patch = updates.dropna(subset=self.key).unionByName(
            tombstones, allowMissingColumns=True
        )
        if self._patch is not None:
            previous_patch = self._patch.whole().withColumn(
                "_record", F.coalesce(F.col("_stale")[id_col], id_col)
            )
            unchanged = skew_join(
                previous_patch, record_ids.toDF("_record"), "_record", "left_anti"
            )
            patch = patch.unionByName(unchanged.drop("_record"))
        patch, metrics = save_with_metrics(materialize, patch, n=F.count("*"))
        if metrics["n"] > MAX_PATCH_RATIO * self._base.n_rows:
            compacted = self._without_stale(self._base.whole(), patch).unionByName(
                _filter_current_rows(patch)
            )
            self._base, self._patch = (
                KeyedTable.write(compacted, self._folder, self.key),
                None,
            )
        else:
            self._patch = KeyedTable.write(patch, self._patch_folder(), self.key)

    def read(self, keys: DataFrame) -> DataFrame:
        base_rows = self._base.read(keys)
        if self._patch is None:
            return base_rows
        patch = materialize(self._patch.read(keys))
        return self._without_stale(base_rows, patch).unionByName(
            _filter_current_rows(patch)
        )

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the bucketed base table, then apply the patch to the join result only."""
        validate_join_type(how)
        if self._patch is None:
            return self._base.join(df, how)
        df = materialize(df)
        patch = materialize(self._patch.read(df.select(self.key)))
        matched = self._without_stale(self._base.join(df), patch)
        matched = matched.unionByName(
            skew_join(df, _filter_current_rows(patch), self.key)
        )
        if how == "inner":
            return matched
        matched = materialize(matched)
        unmatched = skew_join(
            df, matched.select(self.key).distinct(), self.key, "left_anti"
        )
        return matched.unionByName(unmatched, allowMissingColumns=True)

    def _patch_folder(self) -> str:
        """Return the patch directory, nested under the base table so that a rebuild starts without a patch."""
        return f"{self._base.path}/patch"

    def _without_stale(self, base_rows: DataFrame, patch: DataFrame) -> DataFrame:
        (id_col,) = patch.schema["_stale"].dataType.names
        join_keys = list(dict.fromkeys([self.key, id_col]))
        tombstones = patch.filter("_stale IS NOT NULL").withColumn(
            id_col, F.col("_stale")[id_col]
        )
        return skew_join(
            base_rows, tombstones.select(*join_keys), join_keys, "left_anti"
        )


def _filter_current_rows(patch: DataFrame) -> DataFrame:
    return patch.filter("_stale IS NULL").drop("_stale")
