"""Skew-aware ordering within groups that avoids sorting a hot key in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithspark.plans import skew
from kithspark.plans.parallel import get_shuffle_partitions
from kithspark.plans.scratch import checkpoint, save_with_metrics
from kithspark.plans.skew import as_list, find_hot_keys, skew_join

SortOrder = Sequence[Column | str]

FIRST_TIER_ROWS = 16


def top_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order_by: SortOrder,
    limit: int,
    output_col: str = "pos",
) -> DataFrame:
    """Return the first ``limit`` rows for each key, numbered from 1.

    Spark also applies a literal bound on ``row_number`` before the shuffle, so each task sends at
    most ``limit`` rows per key regardless of skew. This optimization applies for a ``limit`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default).
    """
    if limit < 1:
        raise ValueError(f"top must be at least 1, not {limit}")
    row_number = F.row_number().over(
        Window.partitionBy(*as_list(key)).orderBy(*order_by)
    )
    top_df = df.withColumn(output_col, row_number).filter(f"{output_col} <= {limit}")
    return top_df.withColumn(output_col, F.col(output_col).cast("long"))


def top_overall(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the global top ``limit`` rows, merged from per-partition results and numbered in ``pos``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).withColumn("pos", row_number.cast("long"))


def _add_slice_ids(
    materialized_df: DataFrame, keys: list[str], order_by: SortOrder
) -> DataFrame:
    """Range-partition by the keys and sort order, and add the partition ID as ``_slice``.

    The input must be materialized so that row IDs are deterministic across task retries. The checkpoint
    pins the sampled range boundaries, which could otherwise differ between downstream consumers.
    """
    return checkpoint(
        materialized_df.withColumn("_id", F.monotonically_increasing_id())
        .repartitionByRange(
            get_shuffle_partitions(materialized_df.sparkSession),
            *keys,
            *order_by,
            "_id",
        )
        .select(*materialized_df.columns, F.spark_partition_id().alias("_slice"))
    )


def _slice_hot_keys(
    df: DataFrame, keys: list[str], order_by: SortOrder, sized_by: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    """Split the input into regular rows and hot-key rows; the latter is None if there are no hot keys.

    Hot-key rows get a ``_slice`` ID that increases with the sort order. Slices are roughly equal
    in size, even when the rows are duplicates.
    """
    if sized_by is None:
        df, metrics = save_with_metrics(checkpoint, df, n_rows=F.count("*"))
        if metrics["n_rows"] <= skew.HOT_ROWS:
            return df, None
        sized_by = df
    hot_keys = find_hot_keys(sized_by, keys)
    if hot_keys is None:
        return df, None
    hot_df = checkpoint(df.join(F.broadcast(hot_keys), keys, "left_semi"))
    return df.join(F.broadcast(hot_keys), keys, "left_anti"), _add_slice_ids(
        hot_df, keys, order_by
    )


def _cumulative_sum(
    amount: Column, partition_by: list[str], order_by: SortOrder
) -> Column:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0))


def _running_total_by_slice(
    sliced_df: DataFrame,
    keys: list[str],
    order_by: SortOrder,
    amount: Column,
    output_col: str,
) -> DataFrame:
    preceding_total = F.sum("_total").over(
        Window.partitionBy(*keys).orderBy("_slice")
    ) - F.col("_total")
    # The offsets table has at most one row per key plus one per partition.
    offsets = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(F.sum(amount).alias("_total"))
        .select(*keys, "_slice", preceding_total.alias("_offset"))
    )
    total = _cumulative_sum(amount, [*keys, "_slice"], order_by) + F.col("_offset")
    return (
        sliced_df.join(offsets, [*keys, "_slice"])
        .withColumn(output_col, total)
        .drop("_slice", "_offset")
    )


def running_total(
    df: DataFrame,
    key: str | Sequence[str],
    order_by: SortOrder,
    amount: Column,
    output_col: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each key, including the current row.

    Hot keys are summed per slice, with each slice offset by the total of the preceding slices.
    To detect hot keys, the input is checkpointed and counted, unless ``sized_by`` provides a
    cheaper DataFrame with approximately the same row count per key.
    """
    keys = as_list(key)
    regular_df, sliced_df = _slice_hot_keys(df, keys, order_by, sized_by)
    result = regular_df.select(
        *df.columns, _cumulative_sum(amount, keys, order_by).alias(output_col)
    )
    return (
        result
        if sliced_df is None
        else result.unionByName(
            _running_total_by_slice(sliced_df, keys, order_by, amount, output_col)
        )
    )


def number_rows(
    df: DataFrame,
    key: str | Sequence[str],
    order_by: SortOrder,
    output_col: str = "pos",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number within each key. See :func:`running_total` for skew handling."""
    return running_total(df, key, order_by, F.lit(1), output_col, sized_by)


def number_rows_by_range(
    materialized_df: DataFrame, key: str, order_by: SortOrder, output_col: str = "pos"
) -> DataFrame:
    """Like :func:`number_rows`, but treat every key as hot. Use for materialized, low-cardinality input."""
    return _running_total_by_slice(
        _add_slice_ids(materialized_df, [key], order_by),
        [key],
        order_by,
        F.lit(1),
        output_col,
    )


def add_preceding_max(
    df: DataFrame, key: str, order_by: SortOrder, columns: Mapping[str, str]
) -> DataFrame:
    """Add the maximum over each key's preceding rows. ``columns`` maps output names to source columns.

    For a struct whose first field is the sort value, this is the latest non-null value. Hot keys
    are processed per slice, as in :func:`running_total`.
    """

    def build_max_exprs(
        partition_by: list[str], sort_cols: SortOrder
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {name: F.max(column).over(window) for name, column in columns.items()}

    regular_df, sliced_df = _slice_hot_keys(df, [key], order_by, None)
    result = regular_df.withColumns(build_max_exprs([key], order_by))
    if sliced_df is None:
        return result
    prior_slice_max_df = (
        sliced_df.groupBy(key, "_slice")
        .agg(*(F.max(column).alias(column) for column in columns.values()))
        .withColumns(build_max_exprs([key], ["_slice"]))
        .select(key, "_slice", F.struct(*columns).alias("_carried"))
    )
    in_slice_max = build_max_exprs([key, "_slice"], order_by)
    hot_df = sliced_df.join(F.broadcast(prior_slice_max_df), [key, "_slice"])
    hot_df = hot_df.withColumns(
        {
            name: F.greatest(in_slice_max[name], F.col("_carried")[name])
            for name in columns
        }
    )
    return result.unionByName(hot_df.drop("_slice", "_carried"))


def collect_ordered_lists(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    item_col: str,
    output_col: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Collect each key's ``item_col`` values into an array, sorted ascending by ``order_by``.

    Hot keys are collected and sorted per slice; only the final concatenation runs in a single
    task. The array must still fit in one row. For larger groups, use :func:`collect_ordered_pages`.
    """

    def collect_sorted(value_col: str, sort_cols: Sequence[str]) -> Column:
        fields = dict.fromkeys([*sort_cols, value_col])
        return F.sort_array(F.collect_list(F.struct(*fields)))[value_col]

    regular_df, sliced_df = _slice_hot_keys(df, [key], order_by, sized_by)
    regular_lists = regular_df.groupBy(key).agg(
        collect_sorted(item_col, order_by).alias(output_col)
    )
    if sliced_df is None:
        return regular_lists
    slice_lists = sliced_df.groupBy(key, "_slice").agg(
        collect_sorted(item_col, order_by).alias("_piece")
    )
    hot_lists = slice_lists.groupBy(key).agg(
        F.flatten(collect_sorted("_piece", ["_slice"])).alias(output_col)
    )
    return regular_lists.unionByName(hot_lists)


def collect_ordered_pages(
    df: DataFrame,
    key: str,
    order_by: SortOrder,
    item_col: str,
    output_col: str,
    page_size: int,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`collect_ordered_lists`, but paginate into arrays of ``page_size`` with a 1-based ``page``."""
    numbered_df = number_rows(df, key, order_by, "_pos", sized_by)
    return numbered_df.groupBy(
        key, F.expr(f"(_pos - 1) div {page_size} + 1").alias("page")
    ).agg(
        F.sort_array(F.collect_list(F.struct("_pos", item_col)))[item_col].alias(
            output_col
        )
    )


def join_top_ranked(readers: DataFrame, ranking: DataFrame, key: str) -> DataFrame:
    """Join each reader to the ranking rows with the same key and ``pos <= depth``.

    Rankings are bucketed into tiers that double in size, which turns the range join into an
    equi-join: each reader matches at most twice the rows it needs, regardless of other readers' depths.
    """

    def tier_expr(position_col: str) -> str:
        return f"greatest(ceil(log2({position_col} / {FIRST_TIER_ROWS})), 0)"

    reader_tiers = readers.withColumn(
        "_tier", F.expr(f"explode(sequence(0L, {tier_expr('depth')}))")
    )
    tiered_ranking = ranking.withColumn("_tier", F.expr(tier_expr("pos")))
    return (
        skew_join(reader_tiers, tiered_ranking, [key, "_tier"])
        .filter("pos <= depth")
        .drop("_tier")
    )
