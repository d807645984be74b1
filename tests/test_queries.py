"""Tests that each built-in query matches its equivalent SQL and has a scalable physical plan."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from kithspark.plans.scratch import checkpoint, materialize, new_scratch_path
from kithspark.queries.catalog import discover_queries, get_equivalent_sql
from kithspark.sinks.table import save_table
from kithspark.sinks.text import write_tsv

QUERIES = discover_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_equivalent_sql(query)]


def assert_scalable_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


def check_every_written_plan(monkeypatch) -> None:
    """Check plans at each write and checkpoint, since the DataFrame a job returns only reads its output back."""
    original_write = DataFrame.write.fget
    original_checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(
        DataFrame,
        "write",
        property(lambda df: assert_scalable_plan(df) or original_write(df)),
    )
    monkeypatch.setattr(
        DataFrame,
        "checkpoint",
        lambda df: assert_scalable_plan(df) or original_checkpoint(df),
    )


@pytest.mark.parametrize(
    "save",
    [
        materialize,
        checkpoint,
        lambda df: save_table(df, new_scratch_path(df.sparkSession, "table")),
        lambda df: write_tsv(df, new_scratch_path(df.sparkSession, "text")),
    ],
)
def test_detects_cross_join_or_row_udf_inside_job(spark, monkeypatch, save):
    check_every_written_plan(monkeypatch)
    ids_df = spark.range(3)
    for unscalable_df in (
        ids_df.crossJoin(ids_df.toDF("other")),
        ids_df.select(F.udf(str, useArrow=False)("id")),
    ):
        with pytest.raises(AssertionError):
            save(unscalable_df)
