"""Purge the data of deleted accounts from the site's stores.

Each purge function returns the store's remaining rows and its removal counts: ``user_id``, ``store``,
``n_removed``. The counts are materialized first. They are small enough to broadcast, so Spark can filter
the store against them without a shuffle.
"""

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithspark.functions.values import exact_id
from kithspark.operators.graph.edges import EDGE_KEY
from kithspark.plans.scratch import materialize
from kithspark.plans.shipping import register_pickle_by_value
from kithspark.plans.skew import skew_join
from kithspark.sources.cells import extract_stored_edges
from kithspark.sources.documents import extract_commenters, with_parsed_body

register_pickle_by_value(__name__)

_JSON_SEPARATORS = re.compile(r"[ \t\r\n,:]*")

PurgeResult = tuple[DataFrame, DataFrame]


def _count_removals(ids: DataFrame, accounts: DataFrame, store: str) -> DataFrame:
    counts = ids.groupBy("user_id").agg(
        F.lit(store).alias("store"), F.count("*").alias("n_removed")
    )
    return materialize(
        counts.dropna().join(
            accounts.select("user_id").distinct(), "user_id", "left_anti"
        )
    )


def _purge_orphan_rows(
    df: DataFrame, id_cols: list[Column], accounts: DataFrame, store: str
) -> PurgeResult:
    """Remove rows that reference an id with no account, counting each row once per distinct orphan id."""
    referenced_ids = df.select(
        F.explode(F.array_distinct(F.array(*id_cols))).alias("user_id")
    )
    removals = _count_removals(referenced_ids, accounts, store)
    orphan_ids = removals.selectExpr("user_id AS _id")
    for id_col in id_cols:
        df = skew_join(df.withColumn("_id", id_col), orphan_ids, "_id", "left_anti")
    return df.drop("_id"), removals


def purge_follow_edges(follows: DataFrame, accounts: DataFrame) -> PurgeResult:
    """Remove edges whose follower or followee is a deleted account."""
    return _purge_orphan_rows(
        follows, [F.col(name) for name in EDGE_KEY], accounts, "follow_edges"
    )


def purge_profile_cells(cells: DataFrame, accounts: DataFrame) -> PurgeResult:
    """Remove all cells whose row key exactly matches the id of a deleted account."""
    return _purge_orphan_rows(
        cells, [exact_id(F.col("row_key"))], accounts, "profile_cells"
    )


def purge_follow_cells(cells: DataFrame, accounts: DataFrame) -> PurgeResult:
    """Remove cell versions that reference a deleted account, and all cells of any current edge that does."""
    cells_with_edges = materialize(
        skew_join(
            cells, extract_stored_edges(cells).drop("written_at"), "row_key", "left"
        )
    )
    raw_id_cols = [
        F.try_validate_utf8(F.col("cell_value").cast("string")),
        *map(F.col, EDGE_KEY),
    ]
    remaining, removals = _purge_orphan_rows(
        cells_with_edges,
        [exact_id(col) for col in raw_id_cols],
        accounts,
        "follow_cells",
    )
    return remaining.drop(*EDGE_KEY), removals


def _iter_json_values(text: str, offset: int) -> Iterator[tuple[object, int, int]]:
    """Yield ``(value, start, end)`` for each key and value in the JSON object or array at ``offset``."""
    decoder = json.JSONDecoder(parse_int=str)
    offset = _JSON_SEPARATORS.match(text, offset + 1).end()
    while text[offset] not in "]}":
        value, end = decoder.raw_decode(text, offset)
        yield value, offset, end
        offset = _JSON_SEPARATORS.match(text, end).end()


def without_comments(doc: str, places: list[int]) -> str:
    """Remove the comments at the given indices from a well-formed document, keeping other values verbatim."""
    members = list(_iter_json_values(doc, doc.index("{")))
    _, start, end = {key[0]: value for key, value in zip(members[::2], members[1::2])}[
        "comments"
    ]
    removed_indices = set(places)
    remaining = (
        doc[lo:hi]
        for i, (_, lo, hi) in enumerate(_iter_json_values(doc, start))
        if i not in removed_indices
    )
    return f"{doc[:start]}[{','.join(remaining)}]{doc[end:]}"


def purge_posts(posts: DataFrame, accounts: DataFrame) -> PurgeResult:
    """Remove the posts of deleted accounts and strip their comments from the remaining well-formed documents."""

    @F.arrow_udf("string")
    def strip_comments(docs: pa.Array, places: pa.Array) -> pa.Array:
        return pa.array(
            map(without_comments, docs.to_pylist(), places.to_pylist()), pa.string()
        )

    remaining, post_removals = _purge_orphan_rows(
        posts, [F.col("uid")], accounts, "posts"
    )
    comments = with_parsed_body(remaining).select(
        "pid", F.inline(extract_commenters(F.col("body"))).alias("place", "user_id")
    )
    comments = materialize(comments)
    comment_removals = _count_removals(comments.select("user_id"), accounts, "comments")
    orphan_comments = skew_join(comments, comment_removals, "user_id")
    comment_indices = orphan_comments.groupBy("pid").agg(
        F.collect_set("place").alias("at")
    )
    updates = skew_join(
        remaining.select("pid", "doc"), materialize(comment_indices), "pid"
    ).distinct()
    updates = materialize(
        updates.select("pid", strip_comments("doc", "at").alias("new_doc"))
    )
    remaining = skew_join(remaining, updates, "pid", "left").withColumn(
        "doc", F.coalesce("new_doc", "doc")
    )
    return remaining.drop("new_doc"), post_removals.union(comment_removals)
