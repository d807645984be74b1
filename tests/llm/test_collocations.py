"""Tests for collocation extraction against a dictionary-based reference implementation."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kithspark.llm import count_streams
from kithspark.llm.collocations import find_collocations, rank_collocations
from tests.helpers import as_multiset
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, edge_case_texts

# Includes words that are prefixes of other words or contain bytes that sort before space and newline.
WORDS = [
    "a",
    "A",
    "a\x01",
    "\x01",
    "ab",
    "É",
    "é",
    "new york",
    "New\tYork city",
    "of the",
    "x\xa0y",
    "🌿",
]
SEPARATORS = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\x0b", "\r\n", "?!", ";", ":"]


def corpus() -> list[tuple]:
    rng = random.Random(3)
    texts = [
        "".join(rng.choice(WORDS) + rng.choice(SEPARATORS) for _ in range(n % 90))
        for n in range(300)
    ]
    rows = [
        *edge_case_texts(),
        *((None, text) for text in texts),
        (7, "..."),
        (8, "of the " * 3000),
    ]
    return [
        (doc_id, text, rng.choice([None, "", "en", "en", "e n+%\né"]))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize(
    "max_words, min_count, cramped", [(4, 5, False), (4, 3, True), (2, 40, True)]
)
def test_collocations_match_brute_force(
    spark, monkeypatch, settings, max_words, min_count, cramped
):
    if cramped:
        monkeypatch.setattr(count_streams, "RUN_BYTES", 8000)
        monkeypatch.setattr(count_streams, "MERGE_BYTES", 8000)
        monkeypatch.setattr(count_streams, "HELD_ENTRIES", 400)
        settings(
            {
                "spark.sql.shuffle.partitions": "13",
                "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
            }
        )
    rows = corpus()
    expected = brute_force.collocations(
        [(lang or "", text) for _, text, lang in rows], max_words, min_count
    )
    assert len(expected) > 50
    assert as_multiset(
        find_collocations(
            make_documents_df(spark, rows), F.col("lang"), max_words, min_count
        )
    ) == as_multiset(expected)


def test_ranks_by_score_then_count_then_byte_order(spark):
    rows = [
        (1, "b c. é c. z c. b c. é c. z c. x y. x y. x y. p q. p q", "en"),
        (2, "m n. m n", "de"),
    ]
    ranked_df = rank_collocations(
        find_collocations(make_documents_df(spark, rows), F.col("lang"), min_count=2)
    )
    expected_en = [
        ("en", rank, phrase)
        for rank, phrase in enumerate(["x y", "p q", "b c", "z c", "é c"], 1)
    ]
    assert as_multiset(ranked_df.select("part", "rank", "phrase")) == as_multiset(
        [*expected_en, ("de", 1, "m n")]
    )


def test_skewed_phrase_prefix_is_split_across_ranges():
    batch = pa.record_batch(
        {"tag": ["en "], "text": [" ".join(f"of the w{n}" for n in range(3000))]}
    )
    keys = count_streams._extract_phrase_keys(batch, 4)
    bounds = count_streams._compute_range_bounds(keys.to_pylist()[::7], 30)
    pages = count_streams._split_into_pages(
        *count_streams._sort_and_sum(keys, np.ones(9000, int)), bounds, 10**6
    )
    assert max(len(page) // 4 for page in pages["counts"].to_pylist()) < 400


def test_merge_buffers_one_page_per_run_instead_of_entire_range(monkeypatch):
    monkeypatch.setattr(count_streams, "MERGE_BYTES", 700)
    sorted_keys = [b"%05d \n" % n for n in range(20_000)]
    runs = [pa.array(sorted_keys[run::10], pa.large_binary()) for run in range(10)]
    pages = [
        count_streams._split_into_pages(
            run, np.ones(len(run)), np.array([], object), 10
        )
        for run in runs
    ]
    merged_chunks = list(
        count_streams._merge_sorted_pages(
            pa.Table.from_batches(pages).sort_by("first").to_batches(2)
        )
    )
    assert max(len(keys) for keys, _ in merged_chunks) <= 200
    assert [key for keys, _ in merged_chunks for key in keys.to_pylist()] == sorted_keys
