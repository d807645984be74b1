"""Reconstruct the change history of the wide-column store from its cell versions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithspark.operators.graph.edges import EDGE_KEY
from kithspark.plans.ordering import add_preceding_max, running_total
from kithspark.plans.scratch import materialize
from kithspark.sources.cells import (
    EDGE_CELL_COLUMNS,
    COLUMN_FAMILY,
    HAS_PROFILE,
    PROFILE_CELL_COLUMNS,
)


def extract_row_changes(cells: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return one change record per ``row_key`` and ``written_at``, with ``before`` and ``after`` structs.

    Writes that change no value are dropped, and versions with the same timestamp are applied together.
    Deletions and invalid UTF-8 values become null.
    """
    version = F.struct(
        "written_at",
        F.try_validate_utf8(F.col("cell_value").cast("string")).alias("text"),
    )
    pivot_aggs = (
        F.max(F.when(F.col("qualifier") == name, version)).alias(name)
        for name in columns
    )
    row_versions = (
        cells.filter(
            (F.col("col_family") == COLUMN_FAMILY) & F.col("qualifier").isin(*columns)
        )
        .groupBy("row_key", "written_at")
        .agg(*pivot_aggs)
    )
    row_versions = add_preceding_max(
        row_versions,
        "row_key",
        ["written_at"],
        {f"old_{name}": name for name in columns},
    )
    before = ", ".join(
        f"old_{name}.text AS {column}" for name, column in columns.items()
    )
    after = ", ".join(
        f"nvl({name}, old_{name}).text AS {column}" for name, column in columns.items()
    )
    state_exprs = f"struct({before}) AS before", f"struct({after}) AS after"
    return row_versions.selectExpr("row_key", "written_at", *state_exprs).filter(
        "before != after"
    )


def build_profile_history(profile_cells: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's name and picture, from ``valid_from`` up to ``valid_to``.

    ``valid_to`` is null for the current record. Periods in which both cells are missing have no record.
    """
    changes = materialize(extract_row_changes(profile_cells, PROFILE_CELL_COLUMNS))
    expired = add_preceding_max(
        changes, "row_key", ["written_at"], {"valid_from": "written_at"}
    )
    expired = expired.selectExpr(
        "row_key", "valid_from", "written_at AS valid_to", "before.*"
    )
    latest = changes.groupBy("row_key").agg(
        F.max(F.struct("written_at", "after")).alias("last")
    )
    current = latest.selectExpr("row_key", "last.written_at", "NULL", "last.after.*")
    return expired.union(current).filter(HAS_PROFILE)


def daily_churn(follow_cells: DataFrame) -> DataFrame:
    """Compute ``gained``, ``lost`` and end-of-day ``followers`` per ``user_id`` and ``change_date``.

    A follow is active while at least one row key stores it, so moving it to another key is not churn.
    """
    deltas = (
        extract_row_changes(follow_cells, EDGE_CELL_COLUMNS)
        .selectExpr("written_at", "stack(2, before, -1, after, 1) AS (pair, step)")
        .select("written_at", "pair.*", "step")
        .dropna(subset=EDGE_KEY)
        .groupBy(*EDGE_KEY, "written_at")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    # This window is safe from skew: a user has at most one row per day, regardless of follower count.
    daily_window = Window.partitionBy("user_id").orderBy("change_date")
    return (
        running_total(deltas, EDGE_KEY, ["written_at"], F.col("step"), "n_keys")
        .filter("n_keys IN (0, step)")
        .groupBy(
            F.col("followee").alias("user_id"),
            F.col("written_at").cast("date").alias("change_date"),
        )
        .agg(
            F.expr("count_if(step > 0) AS gained"), F.expr("count_if(step < 0) AS lost")
        )
        .withColumn(
            "followers", F.sum(F.col("gained") - F.col("lost")).over(daily_window)
        )
    )
