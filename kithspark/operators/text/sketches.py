"""Approximate phrase statistics that shuffle compact sketches instead of every phrase."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithspark.operators.text.phrases import MAX_WORDS, ngrams

# 2^14 HyperLogLog registers give a standard error of 0.8%.
CARDINALITY_PRECISION = 14
# Sketches are merged in two stages; the first merges groups of this many tasks.
TASKS_PER_MERGE = 256


def _merge_group_id() -> Column:
    return F.expr(f"spark_partition_id() div {TASKS_PER_MERGE}")


def frequent_phrases(lines: DataFrame, min_share: float = 0.0002) -> DataFrame:
    """Return the phrases that make up at least ``min_share`` of all phrases of the same length.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the total, and is sized
    to keep that below half of ``min_share``. The estimates ``n`` are upper bounds, so no
    frequent phrase is missed and none below half of ``min_share`` is reported.
    """
    n_counters = 2 ** math.ceil(math.log2(7 / min_share))
    max_tracked = n_counters * 3 // 4
    partial_sketches = (
        ngrams(lines.withColumn("tasks", _merge_group_id()), keep=["tasks"])
        .groupBy("n_words", "tasks")
        .agg(
            F.expr(f"approx_top_k_accumulate(phrase, {max_tracked}) AS sketch"),
            F.count("*").alias("total"),
        )
    )
    merged = partial_sketches.groupBy("n_words").agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        F.sum("total").alias("total"),
    )
    max_results = math.ceil(2 / min_share)
    return (
        merged.selectExpr(
            "n_words",
            "total",
            f"inline(approx_top_k_estimate(sketch, {max_results})) AS (phrase, n)",
        )
        .filter(f"n >= total * {min_share:.12f}BD")
        .select("phrase", "n_words", "n", "total")
    )


def estimate_phrase_growth(lines: DataFrame) -> DataFrame:
    """Return cumulative occurrences and approximate distinct phrases by arrival month and phrase length."""
    monthly = lines.select(
        F.trunc(F.col("arrived_at").cast("date"), "month").alias("month_start"), "line"
    )
    group_keys = ["month_start", "n_words"]
    sketches = (
        ngrams(monthly, keep=["month_start"])
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("phrase", CARDINALITY_PRECISION).alias("sketch"),
        )
    )
    placeholders = (
        monthly.select("month_start")
        .distinct()
        .selectExpr(
            "month_start", f"explode(sequence(1L, {MAX_WORDS})) AS n_words", "0L AS n"
        )
    )
    # Each window partition has up to two rows per month: the sketch, and a placeholder kept as the output.
    cumulative_window = Window.partitionBy("n_words").orderBy("month_start")
    return (
        placeholders.unionByName(sketches, allowMissingColumns=True)
        .withColumn("occurrences", F.sum("n").over(cumulative_window))
        .withColumn(
            "n_phrases",
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)),
        )
        .filter("n = 0")
        .select(*group_keys, "occurrences", "n_phrases")
    )
