"""Test that the query plan helpers return correct results and spread hot keys across tasks."""

import os
import random
from collections import defaultdict
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kithspark.plans import ordering, skew
from kithspark.plans.parallel import run_concurrently
from kithspark.plans.scratch import (
    materialize,
    materialize_all,
    new_scratch_path,
    scratch_scope,
)
from kithspark.plans.small import create_small_df
from tests.helpers import Stop, as_multiset, final_plan, stop

_random = random.Random(3)
# Key 0 is a hot key: it has most of the rows, and most of those are duplicates of a single row.
ROWS = [(0, 5)] * 150 + [
    (_random.choice([0, 0, 1, n % 20]), _random.randrange(50)) for n in range(150)
]


@pytest.fixture
def rows(spark):
    return create_small_df(spark, ROWS, "key bigint, value bigint")


def sorted_values() -> dict:
    groups = defaultdict(list)
    for key, value in sorted(ROWS):
        groups[key].append(value)
    return groups


def largest_partition_share(df) -> float:
    partition_sizes = as_multiset(
        row[-1:] for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_fan_out_join_splits_small_key_that_dominates_known_output_size(
    spark, settings
):
    settings({"spark.sql.shuffle.partitions": 16})
    df = spark.range(150).selectExpr("greatest(id, 100) AS key", "id")
    joined_df = skew.fan_out_join(df, df.toDF("key", "other"), "key", n_pairs=10_000)
    assert joined_df.count() == 101 * 101 + 49
    assert largest_partition_share(joined_df) < 0.3


def test_skew_join_splits_skewed_partitions_when_plain_join_does_not(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        }
    )
    facts_df = spark.range(20_000, numPartitions=8).selectExpr(
        "if(id % 20 > 0, 0, id) AS key", "id"
    )
    key_counts_df = facts_df.groupBy("key").count()
    assert "skew=true" not in final_plan(facts_df.join(key_counts_df, "key"))
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert "skew=true" in final_plan(
            skew.skew_join(facts_df, key_counts_df, "key", how)
        )


def test_top_per_key_applies_limit_before_shuffle(rows):
    top_df = ordering.top_per_key(rows, "key", [F.desc("value")], 2)
    assert "2, Partial" in final_plan(top_df)
    assert as_multiset(top_df) == as_multiset(
        (key, value, pos)
        for key, values in sorted_values().items()
        for pos, value in enumerate(values[::-1][:2], 1)
    )
    with pytest.raises(ValueError):
        ordering.top_per_key(rows, "key", ["value"], 0)


def test_join_top_ranked_returns_exactly_the_requested_depth(spark):
    depths = [1, 15, 16, 17, 32, 33, 500]
    requests_df = create_small_df(
        spark, [(1, depth) for depth in depths], "key bigint, depth bigint"
    )
    ranking_df = spark.range(1, 101).selectExpr("1L AS key", "id AS pos")
    result_df = ordering.join_top_ranked(requests_df, ranking_df, "key").select(
        "depth", "pos"
    )
    assert as_multiset(result_df) == as_multiset(
        (depth, pos + 1) for depth in depths for pos in range(min(depth, 100))
    )


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark, rows):
    outer_df = materialize(rows)
    with scratch_scope(spark):
        files = [
            name.removeprefix("file://")
            for name in materialize_all(rows, rows)[1].inputFiles()
        ]
        assert files and all(
            name.startswith(spark.conf.get("spark.checkpoint.dir")) for name in files
        )
    assert not any(map(os.path.exists, files))
    assert as_multiset(outer_df) == as_multiset(ROWS)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "rows")


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(Stop):
        run_concurrently(spark, stop, lambda: counts.append(spark.range(5).count()))
    assert counts == [5]
