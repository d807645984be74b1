"""Render site responses as JSONP: a JSON object wrapped in ``returnRes(...)``.

A follower or post list can be too large for a single value, so these responses are split into rows of
``id_param``, ``part`` and ``response``. Concatenating an id's parts in order gives its full response.
Almost every id has a single part, which is flagged by ``is_whole``. Each part also records the
``n_followers`` and ``n_posts`` it contains; a count is null if the response has no such list.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithspark.plans.scratch import materialize, save_with_metrics
from kithspark.sources.documents import parse_documents

JSONP_CALLBACK = "returnRes"
ENTRIES_PER_PART = 1000
# Broadcast the ids with multipart responses if there are at most this many.
MAX_BROADCAST_IDS = 500_000

_COUNT_COLUMNS = ("n_followers", "n_posts")


def _to_json_object(*fields: str) -> Column:
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def response(*fields: str) -> Column:
    """Serialize the given columns as a JSONP response, omitting null fields at any depth."""
    return F.concat(F.lit(f"{JSONP_CALLBACK}("), _to_json_object(*fields), F.lit(")"))


def _to_list_fragments(
    entries: DataFrame, json: Column, count_column: str
) -> DataFrame:
    text = F.concat(F.expr("if(pos > 1, ',', '')"), json)
    return entries.select(
        "id_param", "pos", text.alias("text"), F.lit(1).alias(count_column)
    )


def _follower_fragments(followers: DataFrame) -> DataFrame:
    return _to_list_fragments(
        followers, _to_json_object("name", "profile"), "n_followers"
    )


def _post_fragments(posts: DataFrame) -> DataFrame:
    """Emit documents verbatim, wrapping malformed ones as a string field to keep the response valid JSON."""
    json = F.when(F.col("fault").isNull(), F.col("doc")).otherwise(
        _to_json_object("pid", "fault", "doc")
    )
    return _to_list_fragments(parse_documents(posts), json, "n_posts")


def _single_fragment(
    ids: DataFrame, text: Column | str, count_column: str | None = None
) -> DataFrame:
    """Return one text fragment per id. If it opens a list, pass ``count_column`` to start that count at 0."""
    counts = (
        F.lit(0 if name == count_column else None).cast("int").alias(name)
        for name in _COUNT_COLUMNS
    )
    return ids.select("id_param", F.lit(text).alias("text"), *counts)


def _concat_fragment_aggs(order_by: list[str], text_column: str) -> list[Column]:
    """Return aggregate expressions that concatenate fragments in order and sum their counts."""
    sorted_texts = F.sort_array(F.collect_list(F.struct(*order_by, text_column)))[
        text_column
    ]
    counts = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    return [F.array_join(sorted_texts, "").alias("response"), *counts]


def _build_response_parts(
    header: DataFrame, entries: DataFrame, *footers: DataFrame
) -> DataFrame:
    """Assemble each id's header, entries (in ``pos`` order) and footers, shuffling each fragment once."""
    part = F.expr(f"(pos - 1) div {ENTRIES_PER_PART} + 1")
    multipart_ids = (
        entries.filter(f"pos > {ENTRIES_PER_PART}")
        .groupBy("id_param")
        .agg(F.max(part).alias("n_parts"))
    )
    multipart_ids, metrics = save_with_metrics(
        materialize, multipart_ids, n_ids=F.count("*")
    )
    multipart_ids = (
        F.broadcast(multipart_ids)
        if metrics["n_ids"] <= MAX_BROADCAST_IDS
        else multipart_ids
    )
    header, *footers = (
        df.join(multipart_ids, "id_param", "left").fillna({"n_parts": 1})
        for df in (header, *footers)
    )
    sections = [header.withColumn("part", F.lit(1)), entries.withColumn("part", part)]
    sections += [df.withColumn("part", F.col("n_parts")) for df in footers]
    numbered_sections = (
        df.withColumn("section", F.lit(index)) for index, df in enumerate(sections)
    )
    fragments = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), numbered_sections
    )
    parts = fragments.groupBy("id_param", "part")
    return parts.agg(
        *_concat_fragment_aggs(["section", "pos"], "text"),
        F.expr("max(n_parts) <=> 1 AS is_whole"),
    )


def build_follower_responses(ids: DataFrame, followers: DataFrame) -> DataFrame:
    """Build a response with the ``followers`` list for each id."""
    header = _single_fragment(ids, f'{JSONP_CALLBACK}({{"followers":[', "n_followers")
    return _build_response_parts(
        header, _follower_fragments(followers), _single_fragment(ids, "]})")
    )


def build_homepage_responses(ids: DataFrame, posts: DataFrame) -> DataFrame:
    """Build a response with the ``posts`` list for each id."""
    header = _single_fragment(ids, f'{JSONP_CALLBACK}({{"posts":[', "n_posts")
    return _build_response_parts(
        header, _post_fragments(posts), _single_fragment(ids, "]})")
    )


def build_timeline_responses(
    profiles: DataFrame, followers: DataFrame, posts: DataFrame
) -> DataFrame:
    """Build a response for each id with ``name`` and ``profile`` (if known), ``followers`` and ``posts``."""
    profile_json = _to_json_object("name", "profile", "followers")
    json_prefix = F.left(profile_json, F.length(profile_json) - len("]}"))
    header_text = F.concat(F.lit(f"{JSONP_CALLBACK}("), json_prefix)
    header = _single_fragment(
        profiles.withColumn("followers", F.array()), header_text, "n_followers"
    )
    footers = (
        _single_fragment(profiles, '],"posts":[', "n_posts"),
        _post_fragments(posts),
        _single_fragment(profiles, "]})"),
    )
    return _build_response_parts(header, _follower_fragments(followers), *footers)


def merge_response_parts(parts: DataFrame) -> DataFrame:
    """Merge each id's saved parts into one ``response`` with its counts.

    The largest response must fit in a single row. Only multipart responses are shuffled.
    """
    merged = (
        parts.filter("NOT is_whole")
        .groupBy("id_param")
        .agg(*_concat_fragment_aggs(["part"], "response"))
    )
    return parts.filter("is_whole").select(*merged.columns).union(merged)
