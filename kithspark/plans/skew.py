"""Hot key detection, salting and joins for skewed data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithspark.plans.parallel import repartition_by_keys, get_shuffle_partitions
from kithspark.plans.scratch import checkpoint, save_with_metrics

# A key is hot above HOT_ROWS rows. A join key is skewed above BUSY_PAIRS output pairs.
HOT_ROWS = 50_000
BUSY_PAIRS = 1_000_000
# Skewed join keys are split into grid cells of this many pairs, capped at enough cells to balance all partitions.
PAIRS_PER_CELL = 100_000
CELLS_PER_PARTITION = 8
# Only the largest keys are split. This caps the broadcast size, and any remaining key
# accounts for less than 1/MAX_SPLIT_KEYS of the work.
MAX_SPLIT_KEYS = 10_000


def as_list(columns: str | Sequence[str]) -> list[str]:
    """Normalize a column name or a sequence of column names to a list."""
    return [columns] if isinstance(columns, str) else list(columns)


def skew_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join a potentially skewed DataFrame to a lookup table with a few rows per key.

    AQE splits a skewed join partition only if both sides come directly from the join's own
    shuffle and no downstream step depends on its partitioning. That fails in the most common
    case, a lookup that was just aggregated by the join key. Joining on ``greatest(k, k)``,
    which equals ``k`` but matches no existing partitioning, guarantees both conditions.
    Spark still broadcasts the lookup if it is small enough.
    """
    key_aliases = {key: f"_lookup_{key}" for key in as_list(on)}
    condition = " AND ".join(
        f"greatest(`{key}`, `{key}`) = greatest(`{alias}`, `{alias}`)"
        for key, alias in key_aliases.items()
    )
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def _largest_keys(key_sizes: DataFrame, size: str, threshold: int) -> DataFrame | None:
    top_keys = (
        key_sizes.filter(f"{size} > {threshold}")
        .orderBy(F.desc(size))
        .limit(MAX_SPLIT_KEYS)
    )
    top_keys, metrics = save_with_metrics(checkpoint, top_keys, n_keys=F.count("*"))
    return top_keys if metrics["n_keys"] else None


def hot_key_sizes(
    df: DataFrame, key: str | Sequence[str], weight: str | None = None
) -> DataFrame | None:
    """Return up to ``MAX_SPLIT_KEYS`` hot keys with their row counts (``n_rows``), or None if there are none.

    If ``weight`` is given, that column is summed instead of counting rows.
    """
    key_sizes = df.groupBy(*as_list(key)).agg(
        (F.sum(weight) if weight else F.count("*")).alias("n_rows")
    )
    return _largest_keys(key_sizes, "n_rows", HOT_ROWS)


def find_hot_keys(
    df: DataFrame, key: str | Sequence[str], weight: str | None = None
) -> DataFrame | None:
    """Return the keys from :func:`hot_key_sizes` without their row counts."""
    key_sizes = hot_key_sizes(df, key, weight)
    return None if key_sizes is None else key_sizes.drop("n_rows")


def salt_hot_keys(
    df: DataFrame, key: str, hot_keys: DataFrame | None, by: str
) -> DataFrame:
    """Repartition by the key and a new ``salt`` column that spreads the keys from :func:`find_hot_keys`.

    Rows with the same key and ``by`` value stay in the same partition. Aggregations and windows
    that include both the key and the salt need no further shuffle.
    """
    if hot_keys is None:
        return repartition_by_keys(df, key).withColumn("salt", F.lit(0))
    salt_counts = hot_keys.withColumn(
        "salt", F.lit(CELLS_PER_PARTITION * get_shuffle_partitions(df.sparkSession))
    )
    salt = F.expr(f"pmod(xxhash64(`{by}`), nvl(salt, 1))")
    return repartition_by_keys(
        df.join(F.broadcast(salt_counts), key, "left").withColumn("salt", salt),
        key,
        "salt",
    )


def find_skewed_join_keys(
    left: DataFrame, right: DataFrame, key: str, share: float = math.inf
) -> DataFrame | None:
    """Return up to ``MAX_SPLIT_KEYS`` keys whose join output is too large for one task, or None if there are none.

    Columns: the key, its row count on each side (``n_left``, ``n_right``, both at least 1) and their
    product ``n_pairs``. A key is skewed if it exceeds ``BUSY_PAIRS`` or ``share``, the target pairs per task.
    """
    tagged_keys = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false")
    )
    key_sizes = tagged_keys.groupBy(key).agg(
        F.expr("greatest(count_if(is_left), 1) AS n_left"),
        F.expr("greatest(count_if(NOT is_left), 1) AS n_right"),
    )
    key_sizes = key_sizes.selectExpr("*", "double(n_left) * n_right AS n_pairs")
    return _largest_keys(key_sizes, "n_pairs", min(BUSY_PAIRS, share))


def grid_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    skewed_keys: DataFrame | None,
    share: float = math.inf,
) -> DataFrame:
    """Inner-join deduplicated inputs, salting both sides for the keys from :func:`find_skewed_join_keys`.

    For each skewed key, left rows are hashed to the rows of a grid and right rows to its columns.
    Each side is replicated along the other axis, so every pair is produced in exactly one cell. The grid
    is shaped by the two input sizes to minimize replication. ``share`` caps the target pairs per cell.
    """
    n_partitions = get_shuffle_partitions(left.sparkSession)
    left = left.dropna(subset=key)
    right = right.dropna(subset=key)
    join_keys = [key]
    if skewed_keys is not None:
        n_cells = f"least(ceil(n_pairs / {min(PAIRS_PER_CELL, share)}), {CELLS_PER_PARTITION * n_partitions})"
        height = f"least(ceil(sqrt({n_cells} * (n_left / n_right))), {n_cells})"
        grid_dims = skewed_keys.selectExpr(
            key, f"{height} AS _height", f"ceil({n_cells} / {height}) AS _width"
        )

        def salt_and_replicate(
            df: DataFrame, hash_col: str, replica_col: str
        ) -> DataFrame:
            return df.join(F.broadcast(grid_dims), key, "left").select(
                *df.columns,
                F.pmod(F.xxhash64(*df.columns), F.expr(f"nvl({hash_col}, 1)")).alias(
                    hash_col
                ),
                F.expr(
                    f"explode(sequence(0L, nvl({replica_col}, 1) - 1)) AS {replica_col}"
                ),
            )

        left = salt_and_replicate(left, "_height", "_width")
        right = salt_and_replicate(right, "_width", "_height")
        join_keys += ["_height", "_width"]
    joined_df = repartition_by_keys(left, *join_keys).join(
        right.repartition(n_partitions, *join_keys).hint("merge"), join_keys
    )
    return joined_df.drop("_height", "_width")


def fan_out_join(
    left: DataFrame, right: DataFrame, key: str, n_pairs: int | None = None
) -> DataFrame:
    """Perform a many-to-many inner join that balances both input and output across tasks.

    Both sides are read twice, so they should be materialized or cheap to compute. If ``n_pairs`` gives the
    estimated output size, keys exceeding one partition's share of it are split even below ``BUSY_PAIRS``.
    """
    share = (
        math.inf
        if n_pairs is None
        else n_pairs // get_shuffle_partitions(left.sparkSession) + 1
    )
    return grid_join(
        left, right, key, find_skewed_join_keys(left, right, key, share), share
    )
