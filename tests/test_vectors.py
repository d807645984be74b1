"""Tests for factorization against dense linear algebra, and for vector search against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from kithspark.operators.text import word_vectors
from kithspark.queries.suggestions import related_word_suggestions
from tests.helpers import as_multiset, make_lines_df


def collect_as_matrix(vectors_df) -> tuple[dict, np.ndarray]:
    ids, rows = zip(*sorted(vectors_df.collect()))
    return {vector_id: index for index, vector_id in enumerate(ids)}, np.array(rows)


def recall(results: list[tuple], queries_df, items_df, excluded_df, k: int) -> float:
    """Return the fraction of (query, item, score) rows in the exact top k. Each query must have k results."""
    (query_index, query_matrix), (item_index, item_matrix) = collect_as_matrix(
        queries_df
    ), collect_as_matrix(items_df)
    scores = query_matrix @ item_matrix.T
    for query, item in excluded_df.collect():
        scores[query_index[query], item_index[item]] = -np.inf
    assert Counter(query for query, _, _ in set(results)) == dict.fromkeys(
        query_index, k
    )
    exact_scores = np.array(
        [scores[query_index[query], item_index[item]] for query, item, _ in results]
    )
    assert np.allclose([score for _, _, score in results], exact_scores)
    kth_scores = np.sort(scores)[:, -k]
    return np.mean(
        exact_scores
        >= kth_scores[[query_index[query] for query, _, _ in results]] - 1e-9
    )


def test_related_words_come_from_the_same_topic(spark):
    rng = random.Random(1)
    topics = [[topic + word for word in "abcdefgh"] for topic in "klmnop"]
    lines = [
        " ".join(rng.choices([*rng.choice(topics), "the"], k=8)) for _ in range(300)
    ]
    vectors_df = word_vectors.word_vectors(
        make_lines_df(spark, *lines, "ka kb konce kc kd", "alone", "")
    )
    rows = word_vectors.find_similar_words(vectors_df).filter("word != 'the'").collect()
    words = ["konce", *(word for topic in topics for word in topic)]
    assert as_multiset(row[:2] for row in rows) == as_multiset(
        (word, pos + 1) for word in words for pos in range(5)
    )
    assert np.mean([row.word[0] == row.suggestion[0] for row in rows]) > 0.95
