"""Conversion of small driver-side Python values to DataFrames and column literals."""

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def matrix_literal(matrix: list[list[float]]) -> Column:
    """Return an ``array<array<double>>`` literal. Uses JSON because ``lit`` would call the JVM per element."""
    return F.from_json(F.lit(json.dumps(matrix)), "array<array<double>>")
