"""Audit how many documents each filter removes under every possible filter order.

A filter late in a pipeline can look ineffective because an earlier one already dropped its documents.
This module evaluates every filter once per document and records the failures in a bitmask, one bit per
filter. The document count per mask is enough to derive the outcome of any filter order.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithspark.llm.corpus import doc_key
from kithspark.plans.skew import skew_join

# The report has n * n! rows per group, which is 35,280 at this limit.
MAX_FILTERS = 7

# Identifies failing documents: a predicate on their columns, or a DataFrame of distinct ``doc_key`` values.
Filter = Column | DataFrame


def compute_failure_masks(
    docs: DataFrame, filters: Sequence[Filter], group_col: Column
) -> DataFrame:
    """Return ``doc_id``, ``part`` and the failure ``mask`` for each row; the first filter is the lowest bit.

    A predicate that evaluates to null does not count as a failure.
    """
    predicate_bits = (
        F.coalesce(doc_filter, F.lit(False)).cast("long") * (1 << index)
        for index, doc_filter in enumerate(filters)
        if isinstance(doc_filter, Column)
    )
    masks_df = docs.select(
        doc_key(), group_col.alias("part"), sum(predicate_bits, F.lit(0)).alias("mask")
    )
    for index, doc_filter in enumerate(filters):
        if isinstance(doc_filter, DataFrame):
            bits_df = doc_filter.selectExpr("doc_key", f"{1 << index}L AS bit")
            masks_df = skew_join(masks_df, bits_df, "doc_key", "left")
            masks_df = masks_df.selectExpr(
                "doc_key", "part", "mask + nvl(bit, 0) AS mask"
            )
    return masks_df.select("doc_key.doc_id", "part", "mask")


def _permutation_steps(filter_names: Sequence[str], separator: str) -> Column:
    """Generate a row per permutation and step, with the filter's ``bit`` and a mask of ``earlier`` filters."""
    steps = [
        {
            "filter_order": separator.join(filter_names[index] for index in order),
            "step": position + 1,
            "filter": filter_names[index],
            "bit": 1 << index,
            "earlier": sum(1 << earlier_index for earlier_index in order[:position]),
        }
        for order in permutations(range(len(filter_names)))
        for position, index in enumerate(order)
    ]
    schema = "array<struct<filter_order: string, step: int, filter: string, bit: long, earlier: long>>"
    return F.inline(F.from_json(F.lit(json.dumps(steps)), schema))


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Filter],
    group_col: Column,
    flags_df: DataFrame | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row per group (``part``), ``filter_order`` and ``step``, with the step's ``filter``.

    Each row counts the group's documents that are ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fail this filter but were already removed) and ``unique_fails`` (fail only this filter).
    ``shapley`` is the filter's removals summed over all orders: its Shapley value times the number of orders.

    ``flags_df`` has a ``doc_id`` and boolean columns. Each of those adds a ``<name>_lost`` count of the
    removed documents flagged by at least one row. Duplicate documents are counted separately, a null
    ``part`` forms its own group, extra columns are ignored, and empty input gives an empty result.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"from 1 to {MAX_FILTERS} filters can be audited, not {len(filters)}"
        )
    masks_df = compute_failure_masks(docs, list(filters.values()), group_col)
    lost_cols = (
        {}
        if flags_df is None
        else {f"{name}_lost": name for name in flags_df.columns if name != "doc_id"}
    )
    if lost_cols:
        doc_flags_df = flags_df.groupBy("doc_id").agg(
            *(F.bool_or(flag).alias(name) for name, flag in lost_cols.items())
        )
        masks_df = skew_join(masks_df, doc_flags_df, "doc_id", "left")
    mask_counts_df = masks_df.groupBy("part", "mask").agg(
        F.count("*").alias("n"), *(F.count_if(name).alias(name) for name in lost_cols)
    )

    def sum_if(value_sql: str, condition: str) -> Column:
        return F.expr(f"sum(if({condition}, {value_sql}, 0))")

    is_removed = "mask & (earlier | bit) = bit"
    return (
        mask_counts_df.select("*", _permutation_steps(list(filters), separator))
        .groupBy("part", "filter_order", "step", "filter")
        .agg(
            sum_if("n", "mask & (earlier | bit) = 0").alias("kept"),
            sum_if("n", is_removed).alias("removed"),
            sum_if("n", "mask & bit > 0 AND mask & earlier > 0").alias("redundant"),
            sum_if("n", "mask = bit").alias("unique_fails"),
            *(sum_if(f"`{name}`", is_removed).alias(name) for name in lost_cols),
            # Among the filters a document fails, each runs first in the same number of permutations.
            sum_if(
                f"n * ({factorial(len(filters))} div bit_count(mask))", "mask & bit > 0"
            ).alias("shapley"),
        )
    )
