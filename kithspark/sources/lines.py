"""Read text files and parse two tab-separated formats: edge lists and phrase counts.

The parsers keep every line and add a ``fault`` column, null for valid lines, so that a job can
quarantine the invalid ones. Spark's CSV reader is not used because quotes are literal characters
and fields after the second are ignored.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Patterns for valid lines. A phrase is a sequence of non-empty words separated by single spaces.
PHRASE_PATTERN = r"[^\t ]++(?: [^\t ]++)*+"
COUNT_LINE_PATTERN = rf"^{PHRASE_PATTERN}\t[0-9]{{1,12}}(?:\t|\z)"
NUMERIC_EDGE_LINE_PATTERN = r"^[0-9]{1,18}\t[0-9]{1,18}(?:\t|\z)"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all text files in a folder as ``file_name``, ``line``."""
    return spark.read.text(folder).selectExpr(
        "_metadata.file_path AS file_name", "value AS line"
    )


def read_tsv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read files written by :func:`kithspark.sinks.text.write_tsv`."""
    fields = enumerate(StructType.fromDDL(schema), start=1)
    return read_lines(spark, folder).select(
        *(
            _tsv_field(position).cast(field.dataType).alias(field.name)
            for position, field in fields
        )
    )


def _tsv_field(position: int) -> Column:
    """Extract the field at a 1-based position, empty if missing. ``split_part`` is several times slower."""
    padded = F.concat("line", F.lit("\t" * (position - 1)))
    return F.substring_index(F.substring_index(padded, "\t", position), "\t", -1)


def _line_format_error() -> Column:
    line = F.col("line")
    return F.when(line == "", "blank").when(~line.contains("\t"), "no_tab")


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Add ``follower`` and ``followee`` as raw strings, and a ``fault`` for lines missing either."""
    follower, followee = _tsv_field(1), _tsv_field(2)
    error_code = _line_format_error().when(
        (follower == "") | (followee == ""), "empty_id"
    )
    return lines.withColumns(
        {"follower": follower, "followee": followee, "fault": error_code}
    )


def parse_numeric_edge_lines(lines: DataFrame) -> DataFrame:
    """Parse edges like :func:`parse_edge_lines`, but require integer ids."""
    is_valid = F.col("line").rlike(NUMERIC_EDGE_LINE_PATTERN)
    return lines.withColumns(
        {
            "follower": F.when(is_valid, _tsv_field(1).cast("long")),
            "followee": F.when(is_valid, _tsv_field(2).cast("long")),
            "fault": F.when(~is_valid, _line_format_error().otherwise("bad_id")),
        }
    )


def parse_count_lines(lines: DataFrame) -> DataFrame:
    """Add ``phrase``, its count ``n``, and a ``fault`` for the first validation check that fails."""
    line = F.col("line")
    reason = (
        _line_format_error()
        .when(line.rlike(rf"^{PHRASE_PATTERN}\t"), "bad_count")
        .otherwise("bad_phrase")
    )
    error_code = F.when(~line.rlike(COUNT_LINE_PATTERN), reason)
    return lines.withColumns(
        {
            "phrase": _tsv_field(1),
            "n": _tsv_field(2).try_cast("long"),
            "fault": error_code,
        }
    )


def filter_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Keep the rows with a null ``fault`` and drop that column."""
    return parsed_df.filter("fault IS NULL").drop("fault")


def extract_text_edges(lines: DataFrame) -> DataFrame:
    """Return the valid lines of an edge list with ``follower`` and ``followee``, including duplicates."""
    return filter_valid_rows(parse_edge_lines(lines))


def aggregate_phrase_counts(lines: DataFrame) -> DataFrame:
    """Sum the counts of valid lines by phrase: ``phrase``, ``n``."""
    return (
        filter_valid_rows(parse_count_lines(lines))
        .groupBy("phrase")
        .agg(F.sum("n").alias("n"))
    )
