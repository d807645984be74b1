"""Exact bitmap representation of the follow graph: mergeable by union, with row size independent of degree.

Each row has a ``user_id``, a ``block`` of 64 consecutive ids, and two bitmaps over that block: the user's
``followees`` and ``followers``. Friends (mutual follows) are their intersection, so no join is needed.

Each bitmap is a single 64-bit integer. ``bitmap_construct_agg`` bitmaps take 4 KB regardless of how many
bits are set, and most users follow only a few accounts with widely spaced ids.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithspark.plans.skew import skew_join

BITMAP_SCHEMA = "user_id bigint, block bigint, followees bigint, followers bigint"
BITMAP_KEY = ["user_id", "block"]
BITMAP_COLUMNS = ["followees", "followers"]

_BLOCK_INDEX_SQL = "shiftright({}, 6)"
_BIT_MASK_SQL = "shiftleft(1L, int({} & 63))"


def _friend_count_sql(followees: str, followers: str) -> str:
    self_mask = f"if(block = {_BLOCK_INDEX_SQL.format('user_id')}, {_BIT_MASK_SQL.format('user_id')}, 0)"
    return f"bit_count(({followees}) & ({followers}) & ~{self_mask})"


def union_bitmaps(bitmaps: DataFrame, *group_cols: str) -> DataFrame:
    """Merge bitmaps with bitwise OR into one row per user and block, optionally per ``group_cols``."""
    return bitmaps.groupBy(*group_cols, *BITMAP_KEY).agg(
        *(F.bit_or(col).alias(col) for col in BITMAP_COLUMNS)
    )


def to_bitmaps(edges: DataFrame, *group_cols: str) -> DataFrame:
    """Convert ``follower``, ``followee`` edges to bitmaps. Both must be non-null; duplicates are allowed."""
    endpoints = edges.selectExpr(
        *group_cols,
        f"""stack(2, follower, {_BLOCK_INDEX_SQL.format("followee")}, {_BIT_MASK_SQL.format("followee")}, 0L,
                     followee, {_BLOCK_INDEX_SQL.format("follower")}, 0L, {_BIT_MASK_SQL.format("follower")})
            AS (user_id, block, followees, followers)""",
    )
    return union_bitmaps(endpoints, *group_cols)


def to_edges(bitmaps: DataFrame) -> DataFrame:
    """Explode :func:`union_bitmaps` output into edges with ``follower``, ``followee`` and ``is_mutual``."""
    bit = F.expr(
        "explode(filter(sequence(0, 63), place -> getbit(followees, place) = 1))"
    )
    return bitmaps.withColumn("bit", bit).selectExpr(
        "user_id AS follower",
        "shiftleft(block, 6) + bit AS followee",
        "getbit(followers, bit) = 1 AS is_mutual",
    )


def bitmap_degrees(bitmaps: DataFrame) -> DataFrame:
    """Count each user's ``followers``, ``followees`` and ``friends`` in :func:`union_bitmaps` output."""
    return bitmaps.groupBy("user_id").agg(
        *(F.sum(F.bit_count(col)).alias(col) for col in reversed(BITMAP_COLUMNS)),
        F.expr(f"sum({_friend_count_sql(*BITMAP_COLUMNS)}) AS friends"),
    )


def diff_bitmap_loads(loads: DataFrame, stored: DataFrame, load_col: str) -> DataFrame:
    """Reduce each load's bitmaps to the bits not already set in ``stored`` or an earlier load.

    ``loads`` must be materialized and is applied in ``load_col`` order. Each row also reports its edge
    count before the diff (``n_edges``) and the number of friends it adds for its user (``new_friends``).
    Only the stored rows whose keys appear in the loads are shuffled.
    """
    affected = skew_join(
        stored, loads.select(*BITMAP_KEY).distinct(), BITMAP_KEY, "left_semi"
    )
    preceding = (
        Window.partitionBy(*BITMAP_KEY)
        .orderBy(load_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    known_bits = {
        f"known_{col}": F.coalesce(F.bit_or(col).over(preceding), F.lit(0))
        for col in BITMAP_COLUMNS
    }
    combined = loads.unionByName(affected, allowMissingColumns=True).withColumns(
        known_bits
    )
    return combined.filter(F.col(load_col).isNotNull()).selectExpr(
        load_col,
        *BITMAP_KEY,
        "bit_count(followees) AS n_edges",
        f"{_friend_count_sql(*(f'{col} | known_{col}' for col in BITMAP_COLUMNS))} - {_friend_count_sql(*known_bits)} AS new_friends",
        *(f"{col} & ~known_{col} AS {col}" for col in BITMAP_COLUMNS),
    )


def find_new_users(loads: DataFrame, stored: DataFrame, load_col: str) -> DataFrame:
    """Return each ``user_id`` in the materialized ``loads`` but not in ``stored``, with its first load."""
    first_loads = loads.groupBy("user_id").agg(F.min(load_col).alias(load_col))
    existing_users = skew_join(
        stored.select("user_id"), first_loads, "user_id", "left_semi"
    ).distinct()
    return first_loads.join(existing_users, "user_id", "left_anti")
