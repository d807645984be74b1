"""Incremental, file-by-file ingestion of a crawled follow graph."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kithspark.operators.graph import bitmaps
from kithspark.operators.graph.bitmaps import BITMAP_SCHEMA, BITMAP_KEY, BITMAP_COLUMNS
from kithspark.plans.scratch import materialize, save_with_metrics
from kithspark.plans.skew import skew_join
from kithspark.sinks.quarantine import BAD_LINES, set_aside
from kithspark.sinks.table import Table
from kithspark.sources.lines import parse_numeric_edge_lines, filter_valid_rows

_COUNTED_ENTITIES = ("edges", "users", "friendships")
_METRIC_COLUMNS = [
    "file_edges",
    *(f"{kind}_{name}" for kind in ("new", "total") for name in _COUNTED_ENTITIES),
]


class CrawledGraph:
    """The distinct edges of all merged files, stored as :mod:`bitmaps <kithspark.operators.graph.bitmaps>`.

    A merge never rereads earlier files and appends only newly set bits. Each file's report row is
    committed to the same table in the same write and marks the file as merged. This makes merges
    idempotent and atomic: a rerun or interrupted run cannot load a file twice or partially.
    """

    def __init__(self, spark: SparkSession, folder: str):
        metrics_schema = ", ".join(f"{name} bigint" for name in _METRIC_COLUMNS)
        self._table = Table(
            spark, folder, f"{BITMAP_SCHEMA}, file_name string, {metrics_schema}"
        )

    def bitmaps(self) -> DataFrame:
        """Return the graph as bitmaps, one row per user and block."""
        return bitmaps.union_bitmaps(self._stored())

    def report(self) -> DataFrame:
        """Return each file's edge count, its new edges, users and friendships, and their running totals."""
        return (
            self._table.read()
            .filter("file_name IS NOT NULL")
            .select("file_name", *_METRIC_COLUMNS)
        )

    def merge(self, lines: DataFrame, strict: bool = False) -> None:
        """Merge complete files, given as ``file_name`` and ``line`` rows, skipping those already merged.

        New files are counted in file name order, after all previously merged files. Their invalid lines
        are quarantined.
        """
        new_files = (
            lines.select("file_name")
            .distinct()
            .join(self.report(), "file_name", "left_anti")
        )
        new_files, metrics = save_with_metrics(materialize, new_files, n=F.count("*"))
        if not metrics["n"]:
            return
        parsed = parse_numeric_edge_lines(
            skew_join(lines, new_files, "file_name", "left_semi")
        )
        set_aside(parsed, self._table.folder, BAD_LINES, strict)
        incoming = materialize(
            bitmaps.to_bitmaps(filter_valid_rows(parsed), "file_name")
        )
        existing = self._stored()
        deltas = materialize(bitmaps.diff_bitmap_loads(incoming, existing, "file_name"))
        report = self._continued(
            new_files, deltas, bitmaps.find_new_users(incoming, existing, "file_name")
        )
        new_bits = deltas.filter("followees | followers != 0").select(
            *BITMAP_KEY, *BITMAP_COLUMNS
        )
        self._table.append(new_bits.unionByName(report, allowMissingColumns=True))

    def _stored(self) -> DataFrame:
        return (
            self._table.read()
            .filter("file_name IS NULL")
            .select(*BITMAP_KEY, *BITMAP_COLUMNS)
        )

    def _continued(
        self, new_files: DataFrame, deltas: DataFrame, new_users: DataFrame
    ) -> DataFrame:
        """Build report rows for new files. With one row per file, the unpartitioned window fits in one task."""
        edge_counts = deltas.groupBy("file_name").agg(
            F.expr("sum(n_edges) AS file_edges"),
            F.expr("sum(bit_count(followees)) AS new_edges"),
            F.expr("sum(new_friends) div 2 AS new_friendships"),
        )
        user_counts = new_users.groupBy("file_name").agg(
            F.count("*").alias("new_users")
        )
        increments = (
            new_files.join(edge_counts, "file_name", "left")
            .join(user_counts, "file_name", "left")
            .fillna(0)
        )
        previous_totals = (
            self.report()
            .agg(*(F.max(f"total_{name}") for name in _COUNTED_ENTITIES))
            .first()
        )
        return increments.withColumns(
            {
                f"total_{name}": F.sum(f"new_{name}").over(Window.orderBy("file_name"))
                + (total or 0)
                for name, total in zip(_COUNTED_ENTITIES, previous_totals)
            }
        )
