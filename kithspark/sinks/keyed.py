"""Parquet tables bucketed by a lookup key, so that lookups and joins never shuffle the stored rows.

Rows are bucketed and sorted by key, and each bucket has its own partition directory. Small key sets are
broadcast, so Spark scans only the matching directories (dynamic partition pruning). Large key sets are
shuffled to match the table's bucketing.

A hot key would produce an oversized bucket, so its rows are *salted* and bucketed by key and salt.
Lookups expand a hot key to all of its salts. Every other key uses salt 0.
"""

import json
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithspark.filesystem import list_names, qualify_path, read_text_file, write_note
from kithspark.plans import skew
from kithspark.plans.lookup import LookupTable
from kithspark.plans.parallel import get_shuffle_partitions
from kithspark.plans.scratch import materialize, save_with_metrics
from kithspark.plans.skew import hot_key_sizes, find_hot_keys, skew_join

ROWS_PER_BUCKET = 1_000_000
# The default of spark.sql.sources.bucketing.maxBuckets.
MAX_BUCKETS = 100_000
# Lookup keys are broadcast up to a measured size of BROADCAST_BYTES. Up to PUSHED_KEYS keys are also
# pushed down to the Parquet reader, which skips pages of the sorted files that cannot contain them.
BROADCAST_BYTES = 16 << 20
PUSHED_KEYS = 10

_LAYOUT = "_layout"


def _list_layout_files(spark: SparkSession, folder: str) -> list[str]:
    """List the layout files. Each write commits by adding a new version, so readers are unaffected."""
    return [name for name in list_names(spark, folder) if name.startswith(_LAYOUT)]


def _read_layout(spark: SparkSession, folder: str) -> dict | None:
    contents = (
        read_text_file(spark, f"{folder}/{name}")
        for name in reversed(_list_layout_files(spark, folder))
    )
    return next(
        (json.loads(text) for text in contents if text and text.endswith("}")), None
    )


def _write_layout(spark: SparkSession, folder: str, layout: dict) -> None:
    last_version = max(
        (
            int(name.removeprefix(_LAYOUT) or 0)
            for name in _list_layout_files(spark, folder)
        ),
        default=0,
    )
    write_note(spark, f"{folder}/{_LAYOUT}{last_version + 1:08d}", json.dumps(layout))


def validate_join_type(how: str) -> None:
    """Raise ValueError unless the join is inner or left, since unmatched stored rows are not read."""
    if how not in ("inner", "left"):
        raise ValueError(f"a join to a keyed table is inner or left, not {how}")


class KeyedTable(LookupTable):
    """The latest table version committed to a directory by :meth:`write`, in this or an earlier session."""

    def __init__(self, spark: SparkSession, folder: str):
        layout = _read_layout(spark, folder)
        if layout is None:
            raise FileNotFoundError(f"{folder} holds no finished keyed table")
        self.key = layout["key"]
        self.n_buckets = layout["n_buckets"]
        table_name = layout["name"]
        self._slot = [self.key, "_salt"]
        path = qualify_path(spark, f"{folder}/{table_name}")
        self.path = path
        self.n_rows = layout.get("n_rows", 0)
        if not spark.catalog.tableExists(table_name):
            bucket_cols = f"(`{self.key}`, _salt)"
            location = json.dumps(f"{path}/rows", ensure_ascii=False)
            spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {table_name} ({layout["schema"]}) USING parquet
                    PARTITIONED BY (_bucket) CLUSTERED BY {bucket_cols} SORTED BY {bucket_cols}
                    INTO {self.n_buckets} BUCKETS LOCATION {location}"""
            )
            spark.catalog.recoverPartitions(table_name)
        self._rows = spark.table(table_name)
        self._split = (
            spark.read.parquet(f"{path}/split") if layout["has_split_keys"] else None
        )

    @classmethod
    def find(cls, spark: SparkSession, folder: str) -> Self | None:
        """Return the table in ``folder``, or None if no write has been committed."""
        return cls(spark, folder) if _read_layout(spark, folder) else None

    @classmethod
    def write(
        cls, df: DataFrame, folder: str, key: str, n_buckets: int | None = None
    ) -> Self:
        """Replace the table with ``df``, dropping rows with a null key.

        An interrupted write leaves the previous version intact. By default, the number of buckets
        scales with the row count.
        """
        spark = df.sparkSession
        table_name = f"keyed_{uuid.uuid4().hex}"
        df, metrics = save_with_metrics(
            materialize, df.dropna(subset=key), n=F.count("*")
        )
        target_buckets = max(
            get_shuffle_partitions(spark), metrics["n"] // ROWS_PER_BUCKET
        )
        n_buckets = n_buckets or min(target_buckets, MAX_BUCKETS)
        path = qualify_path(spark, f"{folder}/{table_name}")
        hot_key_counts = (
            hot_key_sizes(df, key) if metrics["n"] > skew.HOT_ROWS else None
        )
        if hot_key_counts is None:
            salted = df.withColumn("_salt", F.lit(0))
        else:
            salt_counts = hot_key_counts.select(
                key, F.expr(f"int(ceil(n_rows / {skew.HOT_ROWS})) AS _n_salts")
            )
            salt_counts.write.parquet(f"{path}/split")
            # Salt by row position in the materialized files; a hash would give duplicate rows the same salt.
            salt = F.expr(
                "int(monotonically_increasing_id() % nvl(_n_salts, 1)) AS _salt"
            )
            salted = df.join(F.broadcast(salt_counts), key, "left").select(
                *df.columns, salt
            )
        # Bucketing and shuffling use the same hash function, so each task writes one bucket as one file.
        bucketed = salted.repartition(n_buckets, key, "_salt")
        bucketed = bucketed.withColumn(
            "_bucket", F.pmod(F.hash(key, "_salt"), F.lit(n_buckets))
        )
        writer = (
            bucketed.write.partitionBy("_bucket")
            .bucketBy(n_buckets, key, "_salt")
            .sortBy(key, "_salt")
        )
        writer.saveAsTable(table_name, "parquet", path=f"{path}/rows")
        layout = {
            "name": table_name,
            "key": key,
            "n_buckets": n_buckets,
            "has_split_keys": hot_key_counts is not None,
        }
        layout |= {
            "n_rows": metrics["n"],
            "schema": bucketed.schema.toNullable().toDDL(),
        }
        _write_layout(spark, folder, layout)
        return cls(spark, folder)

    def whole(self) -> DataFrame:
        """Return all rows in the table."""
        return self._rows.drop("_salt", "_bucket")

    def read(self, keys: DataFrame) -> DataFrame:
        return self._stored(keys).drop("_salt", "_bucket")

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the table's buckets, using a skew join for small inputs and for hot keys in ``df``."""
        validate_join_type(how)
        df, metrics = save_with_metrics(
            materialize, self._with_salts(df), n=F.count("*")
        )
        if metrics["n"] <= self.n_buckets:
            joined = skew_join(df, self._stored(df.select(self.key)), self._slot, how)
        elif (
            metrics["n"] <= skew.HOT_ROWS
            or (hot_keys := find_hot_keys(df, self.key)) is None
        ):
            joined = df.hint("merge").join(self._rows, self._slot, how)
        else:
            hot_lookup = F.broadcast(hot_keys.toDF("_hot"))
            is_hot = F.col(self.key).eqNullSafe(F.col("_hot"))
            hot_joined = skew_join(
                df.join(hot_lookup, is_hot, "left_semi"),
                self._stored(hot_keys),
                self._slot,
                how,
            )
            non_hot_rows = df.join(hot_lookup, is_hot, "left_anti").hint("merge")
            joined = non_hot_rows.join(self._rows, self._slot, how).unionByName(
                hot_joined
            )
        # A salted key always has stored rows, but not necessarily for every salt, so drop unmatched salts.
        return joined.filter("_bucket IS NOT NULL OR _n_salts = 1").drop(
            "_salt", "_n_salts", "_bucket"
        )

    def _with_salts(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per ``_salt`` value of its key."""
        if self._split is None:
            return df.withColumns({"_n_salts": F.lit(1), "_salt": F.lit(0)})
        with_salt_counts = df.join(F.broadcast(self._split), self.key, "left").fillna(
            {"_n_salts": 1}
        )
        return with_salt_counts.withColumn(
            "_salt", F.expr("explode(sequence(0, _n_salts - 1))")
        )

    def _stored(self, keys: DataFrame) -> DataFrame:
        bucket = F.pmod(F.hash(*self._slot), F.lit(self.n_buckets)).alias("_bucket")
        lookup_keys = self._wanted(keys).to(self._rows.select(self.key).schema)
        salted_keys, row_bytes = (
            self._with_salts(lookup_keys).select(*self._slot, bucket),
            F.octet_length(self.key) + 64,
        )
        salted_keys, metrics = save_with_metrics(
            materialize, salted_keys, n=F.count("*"), n_bytes=F.sum(row_bytes)
        )
        if (metrics["n_bytes"] or 0) > BROADCAST_BYTES:
            matched = self._rows.join(
                salted_keys.drop("_bucket").hint("merge"), self._slot, "left_semi"
            )
        else:
            stored = self._rows
            if metrics["n"] <= PUSHED_KEYS:
                stored = stored.filter(
                    F.col(self.key).isin([row[0] for row in salted_keys.collect()])
                )
            # Dynamic partition pruning requires a filter on the broadcast side, so add one that is always true.
            matched = stored.join(
                F.broadcast(salted_keys.filter("_salt >= 0")),
                salted_keys.columns,
                "left_semi",
            )
        return matched.select(*self._rows.columns)
