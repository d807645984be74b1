"""Jobs that process edge lists of tab-separated follower and followee ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithspark.operators.graph.degrees import in_degrees
from kithspark.operators.graph.edges import EDGE_KEY
from kithspark.sinks.quarantine import BAD_LINES, set_aside
from kithspark.sinks.table import Table
from kithspark.sinks.text import require_empty_output_dir, write_tsv
from kithspark.sources.lines import (
    parse_edge_lines,
    parse_numeric_edge_lines,
    read_lines,
    read_tsv,
    filter_valid_rows,
)

IMPORTED_EDGES_SCHEMA = (
    "follower bigint, followee bigint, copies bigint, n_files bigint"
)


def read_valid_edges(
    spark: SparkSession, input_folder: str, output_folder: str, strict: bool
) -> DataFrame:
    """Return the valid rows of an edge list, quarantining invalid lines in the output directory."""
    parsed = parse_edge_lines(read_lines(spark, input_folder))
    set_aside(parsed, output_folder, BAD_LINES, strict)
    return filter_valid_rows(parsed)


def count_followers(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    distinct: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Count each user's incoming edges and write the user ids and counts as TSV.

    With ``distinct``, identical lines are deduplicated before counting.
    """
    require_empty_output_dir(spark, output_folder)
    edges = read_valid_edges(spark, input_folder, output_folder, strict)
    write_tsv(
        in_degrees(edges.select("line", "followee").distinct() if distinct else edges),
        output_folder,
    )
    return read_tsv(spark, output_folder, "user_id string, followers bigint")


def import_edge_lines(
    lines: DataFrame, table_folder: str, strict: bool = False
) -> DataFrame:
    """Overwrite a typed edge table with the deduplicated edges from a complete set of edge files."""
    parsed = parse_numeric_edge_lines(lines)
    set_aside(parsed, table_folder, BAD_LINES, strict)
    edges = (
        filter_valid_rows(parsed)
        .groupBy(*EDGE_KEY)
        .agg(
            F.count("*").alias("copies"), F.count_distinct("file_name").alias("n_files")
        )
    )
    return Table(lines.sparkSession, table_folder, IMPORTED_EDGES_SCHEMA).replace(edges)
