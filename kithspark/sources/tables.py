"""Declared schemas and readers for the site's tables."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kithspark.filesystem import exists

_CELL_SCHEMA = (
    "row_key string, col_family string, qualifier string, cell_value binary, "
    "written_at timestamp_ntz"
)
_LINE_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "accounts": "user_id bigint, passwd string, user_name string, url string",
    "follow_edges": (
        "follower bigint, followee bigint, followed_at timestamp_ntz, arrived_at timestamp_ntz"
    ),
    "follow_cells": _CELL_SCHEMA,
    "profile_cells": _CELL_SCHEMA,
    "posts": "pid bigint, uid bigint, posted string, doc string, arrived_at timestamp_ntz",
    "site_requests": (
        "req_id bigint, route string, id_param string, pwd_param string, "
        "requested_at timestamp_ntz, arrived_at timestamp_ntz"
    ),
    "edge_lines": _LINE_SCHEMA,
    "corpus_lines": f"{_LINE_SCHEMA}, arrived_at timestamp_ntz",
    "phrase_count_lines": _LINE_SCHEMA,
    "typed_inputs": "input_id bigint, user_id bigint, typed_text string, typed_at timestamp_ntz",
    "documents": "doc_id bigint, text string",
}

SCHEMALESS_FORMATS = ("csv", "json", "xml")

# Input bytes per core in each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a source or has a different type."""


class Source(NamedTuple):
    """A table's location, format and reader options. Sources such as JDBC have options but no path."""

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = {}

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the table, applying its declared schema to text formats and validating it for all others."""
        options = (
            {**self.options}
            if self.path is None
            else {"path": self.path, **self.options}
        )
        if self.format in SCHEMALESS_FORMATS:
            return spark.read.load(format=self.format, schema=SCHEMAS[name], **options)
        return read_with_schema_check(spark, name, self.format, **options)


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in a data directory, either a single Parquet file or a directory of them."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_files(
    spark: SparkSession,
    path: str,
    name: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read files in any format that Spark supports, using a table's declared schema."""
    return spark.read.load(path, file_format, SCHEMAS[name], **options)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory."""
    return read_files(spark, table_path(data_dir, name), name)


def read_with_schema_check(
    spark: SparkSession, name: str, source_format: str, **options: str
) -> DataFrame:
    """Read a self-describing source, such as Parquet or JDBC, and validate its schema.

    Reading with a declared schema would turn a renamed column into nulls; this fails instead.
    Extra columns are dropped. For JDBC, pass ``partitionColumn``, its bounds and
    ``numPartitions`` in the options, or a single task reads the whole table.
    """
    df = spark.read.format(source_format).options(**options).load()
    expected_schema = StructType.fromDDL(SCHEMAS[name])
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")
    return df.select(*expected_schema.names)


def read_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive at a path, using a table's declared schema."""
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory as a stream."""
    if not exists(spark, table_path(data_dir, name)):
        raise FileNotFoundError(table_path(data_dir, name))
    # Use a glob, which can also match a single file; a plain path must be a directory.
    return read_stream(spark, table_path(data_dir, f"{{{name}}}"), name)
