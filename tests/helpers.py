"""Test helpers for building and inspecting small DataFrames."""

import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from kithspark.operators.graph import cores
from kithspark.operators.recommend import friends_of_friends
from kithspark.plans.small import create_small_df
from kithspark.sinks import keyed


class Stop(Exception):
    """Raised by a test to simulate a crash in the middle of a job."""


def stop(*_args, **_options):
    raise Stop


def make_edges_df(spark: SparkSession, pairs) -> DataFrame:
    return create_small_df(spark, list(pairs), "follower bigint, followee bigint")


def keys(spark: SparkSession, *values: int | None) -> DataFrame:
    return create_small_df(spark, [(value,) for value in values], "k bigint")


def make_lines_df(
    spark: SparkSession, *lines: str, file_name: str = "a.txt"
) -> DataFrame:
    return create_small_df(
        spark, [(file_name, line) for line in lines], "file_name string, line string"
    )


def make_counts_df(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return create_small_df(spark, list(counts.items()), "phrase string, n bigint")


def as_multiset(rows) -> Counter:
    """Return the rows of a DataFrame or list as a multiset, for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def collect_as_dict(df: DataFrame) -> dict:
    """Collect a two-column DataFrame into a dict, asserting that the first column is unique."""
    pairs = df.collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def write_text_files(folder, **files: list[str]) -> str:
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / f"{name}.txt").write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def read_output_lines(folder) -> list[str]:
    return sorted(
        line
        for part_file in folder.glob("part-*")
        for line in part_file.read_text().splitlines()
    )


def final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def plan_nodes(df: DataFrame) -> list:
    """Re-execute a DataFrame and return its physical plan nodes with their metrics populated."""
    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    nodes = [execution.executedPlan()]
    for node in nodes:
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif "QueryStage" in node.nodeName():
            nodes.append(node.plan())
        else:
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    return nodes


def stored_side_is_shuffled(df: DataFrame) -> bool:
    """Return whether any exchange has a keyed table scan below it with no join in between."""
    exchanges = [node for node in plan_nodes(df) if node.nodeName() == "Exchange"]
    return any(
        re.search("Join|keyed_|$", node.treeString())[0] == "keyed_"
        for node in exchanges
    )


def _get_metric_values(
    df: DataFrame, operator_pattern: str, metric_name: str
) -> list[int]:
    metrics = (
        node.metrics()
        for node in plan_nodes(df)
        if re.search(operator_pattern, node.nodeName())
    )
    return [node_metrics.apply(metric_name).value() for node_metrics in metrics]


def sum_metric(df: DataFrame, operator_pattern: str, metric_name: str) -> int:
    """Sum a metric over the plan operators whose name matches ``operator_pattern``."""
    return sum(_get_metric_values(df, operator_pattern, metric_name))


def max_join_output_rows(df: DataFrame) -> int:
    """Return the largest output row count of any join in a DataFrame's plan."""
    return max(_get_metric_values(df, "Join", "numOutputRows"), default=0)


def measure_shuffle(
    monkeypatch, job, metric_name: str = "shuffleRecordsWritten"
) -> tuple[DataFrame, int]:
    """Run a job and return its result and total shuffle volume, including all writes and checkpoints."""
    shuffle_sizes = []
    original_write = ClassicDataFrame.write.fget
    original_checkpoint = ClassicDataFrame.checkpoint

    def record_shuffle(df: DataFrame) -> DataFrame:
        shuffle_sizes.append(sum_metric(df, "^Exchange", metric_name))
        return df

    with monkeypatch.context() as patch:
        patch.setattr(
            ClassicDataFrame,
            "write",
            property(lambda df: original_write(record_shuffle(df))),
        )
        patch.setattr(
            ClassicDataFrame,
            "checkpoint",
            lambda df: original_checkpoint(record_shuffle(df)),
        )
        result = record_shuffle(job())
    return result, sum(shuffle_sizes)


def read_parquet_as_text(folder) -> str:
    """Read all Parquet files under a folder into one searchable string."""
    return " ".join(
        str(pq.read_table(path).to_pydict()) for path in folder.rglob("*.parquet")
    )
