"""Tests for post search against a brute-force scan of all posts. All words are synthetic."""

import random
from itertools import product

from kithspark.operators.text import post_search
from kithspark.plans.small import create_small_df
from tests.helpers import as_multiset, measure_shuffle

WORDS = [
    "".join(letters)
    for size in (1, 2, 3, 4)
    for letters in product("abcde", repeat=size)
]


def search(spark, queries: list[str], posts: list[tuple]):
    inputs_df = create_small_df(
        spark, list(enumerate(queries)), "input_id bigint, typed_text string"
    )
    rows = [
        (word, pid, None, posted)
        for pid, (posted, words) in enumerate(posts)
        for word in words
    ]
    index_df = create_small_df(
        spark, rows, "word string, pid bigint, uid bigint, posted string"
    )
    return post_search.search_posts(inputs_df, index_df).select(
        "input_id", "pos", "pid"
    )


def test_long_post_is_not_duplicated_per_word_in_shuffle(spark, monkeypatch):
    posts = [("2025", WORDS)] * 4
    result_df, n_bytes = measure_shuffle(
        monkeypatch, lambda: search(spark, [f"{w} " for w in WORDS], posts), "dataSize"
    )
    assert result_df.count() == 4 * len(WORDS)
    assert n_bytes < 500 * 4 * len(WORDS)


def test_returns_latest_matches_across_shards(spark, monkeypatch):
    overrides = {
        "WORDS_PER_SHARD": 300,
        "QUESTIONS_PER_TASK": 90,
        "PAIRS_AT_ONCE": 50,
        "FIRST_DEPTH": 2,
    }
    for name, size in overrides.items():
        monkeypatch.setattr(post_search, name, size)
    rng = random.Random(3)
    words = [*WORDS[:50], "a'b"]
    posts = [
        (rng.choice([None, "", "1", "2", "é"]), rng.sample(words, 6))
        for _ in range(300)
    ]
    queries = [
        " ".join(rng.choices(words, k=1 + n % 3)) + " " * (n % 2) for n in range(200)
    ] + ["zz"]
    pids_by_recency = sorted(
        range(300),
        key=lambda pid: (posts[pid][0] is not None, posts[pid][0] or "", -pid),
    )[::-1]

    def matches_query(query: str, post_words: list[str]) -> bool:
        *complete_words, prefix = query.split(" ")
        return set(complete_words) <= set(post_words) and any(
            word.startswith(prefix) for word in post_words
        )

    top_pids = [
        [pid for pid in pids_by_recency if matches_query(query, posts[pid][1])][:10]
        for query in queries
    ]
    expected = [
        (n, pos, pid)
        for n, pids in enumerate(top_pids)
        for pos, pid in enumerate(pids, 1)
    ]
    assert as_multiset(search(spark, queries, posts)) == as_multiset(expected)
