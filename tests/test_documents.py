"""Tests for JSON documents that are parsed once and stored. All are synthetic, including the malformed ones."""

import json
import re
from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from kithspark.jobs.imports import store_documents
from kithspark.operators.site.activity import summarize_app_usage, summarize_engagement
from kithspark.operators.site.schemas import infer_document_schema
from kithspark.plans.small import create_small_df
from kithspark.sources.documents import as_integer, field, extract_post_texts
from kithspark.sources.tables import SCHEMAS, load
from tests.helpers import as_multiset, final_plan, collect_as_dict

VALID_DOCS = [
    "{}",
    '{"a": 1, "A": "1", "": null, " $x ": [[], [1.5, true, {"b": 1e999}]], "a": {"b": 2}}',
    '{"a.b": 3, "a": {"b": 123456789012345678901234567890123456789012}, "c[]": 0, "c": [0, 0]}',
    '{"d": {"gone": 1}, "d": [{"é\\n": "x", "é\\n": null}]}',
    '{"deep":' * 10 + "[false]" + "}" * 10,
    '{"app": {"kind": "phone", "build": 7}, "comments": [1, 2]}',
    '{"app": {"kind": 5, "build": "7"}}',
]
MALFORMED_DOCS = ["", "[]", "7", '{"a": 1', '{"a": 1} x']
START = datetime(2025, 1, 1)
JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def make_posts_df(spark, docs):
    rows = [(pid, 1, None, doc, START + timedelta(pid)) for pid, doc in enumerate(docs)]
    return create_small_df(spark, rows * 2, SCHEMAS["posts"])


def values(path: str, value):
    yield path, JSON_TYPE_NAMES.get(type(value), "number")
    for name, item in value.items() if isinstance(value, dict) else ():
        yield from values(f"{path}.{name}", item)
    for item in value if isinstance(value, list) else ():
        yield from values(f"{path}[]", item)


def test_inferred_schema_includes_all_nested_paths(spark, tmp_path):
    store_documents(make_posts_df(spark, VALID_DOCS[:3]), str(tmp_path))
    stored = store_documents(
        make_posts_df(spark, VALID_DOCS + MALFORMED_DOCS), str(tmp_path)
    )
    occurrences = defaultdict(list)
    for pid, doc in enumerate(VALID_DOCS + MALFORMED_DOCS):
        for entry in (
            values("$", json.loads(doc)) if doc in VALID_DOCS else [("$", "broken")]
        ):
            occurrences[entry].append(START + timedelta(pid))
    expected = [
        (*entry, len(times), len(set(times)), min(times), max(times))
        for entry, times in occurrences.items()
    ]
    assert as_multiset(infer_document_schema(stored)) == as_multiset(expected)
    assert as_multiset(stored.select("broken_doc").dropna()) == as_multiset(
        (doc,) for doc in MALFORMED_DOCS
    )
    assert as_multiset(summarize_app_usage(stored).drop("last_seen")) == as_multiset(
        [("phone", 7, 1, 1, 2), (None, None, 6, 1, 0)]
    )


def test_stored_documents_distinguish_integers_from_decimals(spark, tmp_path):
    numbers = ["5", "5.0", "5.5", "9223372036854775807", "9223372036854775808", "5e0"]
    for n, subset in enumerate([numbers[:2], numbers[:3], numbers]):
        stored = store_documents(
            make_posts_df(spark, [f'{{"n": {x}}}' for x in subset]), f"{tmp_path}/{n}"
        )
        actual = collect_as_dict(
            stored.select("pid", as_integer(field(F.col("body"), "$.n")))
        )
        assert actual == dict(
            enumerate([5, None, None, 2**63 - 1, None, None][: len(subset)])
        )


def test_queries_on_stored_documents_match_raw_posts_without_reparsing(
    spark, odd_dir, tmp_path
):
    posts = load(spark, odd_dir, "posts")
    follows = load(spark, odd_dir, "follow_edges")
    stored = store_documents(posts, str(tmp_path))
    for query in (
        lambda df: extract_post_texts(df, "posted"),
        lambda df: summarize_engagement(df, follows),
    ):
        assert as_multiset(query(stored)) == as_multiset(query(posts))
        assert not re.search("parseJson|from_json", final_plan(query(stored)))
        assert len(re.findall("parseJson|from_json", final_plan(query(posts)))) == 1
