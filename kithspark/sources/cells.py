"""Read the current state of a wide-column store that was exported as one row per cell version."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithspark.plans.lookup import Scan, filter_by_keys
from kithspark.plans.scratch import materialize
from kithspark.plans.skew import skew_join

COLUMN_FAMILY = "data"
# Map the qualifiers that the site reads to output column names.
EDGE_CELL_COLUMNS = {"follower": "follower", "followee": "followee"}
PROFILE_CELL_COLUMNS = {"name": "name", "url": "profile"}

HAS_PROFILE = "name IS NOT NULL OR profile IS NOT NULL"


def pivot_latest_cells(cells: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot to one row per ``row_key`` with each qualifier's latest value and the max ``written_at``.

    If the latest version is a tombstone or invalid UTF-8, the value is null, with no fallback to an
    older version. This is a single aggregation, so it also works on a streaming DataFrame.
    """
    latest_values = [
        F.try_validate_utf8(
            F.max_by(
                "cell_value",
                F.when(F.col("qualifier") == qualifier, F.col("written_at")),
            ).cast("string")
        ).alias(column)
        for qualifier, column in columns.items()
    ]
    return (
        cells.filter(
            (F.col("col_family") == COLUMN_FAMILY) & F.col("qualifier").isin(*columns)
        )
        .groupBy("row_key")
        .agg(*latest_values, F.max("written_at").alias("written_at"))
    )


def parse_edge_cells(follow_cells: DataFrame) -> DataFrame:
    """Return stored edges with at least one endpoint; ``fault`` identifies the missing one, if any."""
    error_code = F.when(F.col("follower").isNull(), "no_follower").when(
        F.col("followee").isNull(), "no_followee"
    )
    edges = pivot_latest_cells(follow_cells, EDGE_CELL_COLUMNS)
    return edges.filter("follower IS NOT NULL OR followee IS NOT NULL").withColumn(
        "fault", error_code
    )


def extract_stored_edges(follow_cells: DataFrame) -> DataFrame:
    """Return stored edges with both endpoints: ``row_key``, ``follower``, ``followee``, ``written_at``."""
    return pivot_latest_cells(follow_cells, EDGE_CELL_COLUMNS).dropna(
        subset=["follower", "followee"]
    )


def stored_profiles(profile_cells: DataFrame) -> DataFrame:
    """Return stored users that have a name or a picture: ``row_key``, ``name``, ``profile``."""
    return (
        pivot_latest_cells(profile_cells, PROFILE_CELL_COLUMNS)
        .filter(HAS_PROFILE)
        .drop("written_at")
    )


class EdgesByEnd(Scan):
    """Look up stored edges (``row_key``, ``follower``, ``followee``) by one of their endpoints.

    Only rows where some cell version matches a requested id are pivoted. All versions of those rows are
    read, because a later version may change or delete the id.
    """

    def __init__(self, follow_cells: DataFrame, end: str):
        super().__init__(
            follow_cells,
            end,
            lambda cells: extract_stored_edges(cells).drop("written_at"),
        )

    def read(self, keys: DataFrame) -> DataFrame:
        endpoint_cells = self._rows.filter(
            (F.col("col_family") == COLUMN_FAMILY) & (F.col("qualifier") == self.key)
        )
        row_keys = filter_by_keys(
            endpoint_cells, "cell_value", keys.select(keys[0].cast("binary"))
        ).select("row_key")
        current_edges = self._finish(
            filter_by_keys(self._rows, "row_key", materialize(row_keys))
        )
        return skew_join(current_edges, self._wanted(keys), self.key, "left_semi")
