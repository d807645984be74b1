"""Tests for the operators' shared array utilities against pure-Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kithspark.llm import exchange
from kithspark.llm.words import (
    CASE_SENSITIVE_TABLE,
    TokenizedTexts,
    split_batches,
    mix64,
    rolling_hashes,
)
from tests.llm import brute_force

TEXTS = st.lists(st.none() | st.text("ab \t\n\x00\x1c\xa0é🌿", max_size=60), max_size=6)
INTEGERS = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)
property_settings = settings(deadline=None, database=None, derandomize=True)


def hashes_match_equality(items: list, hashes: np.ndarray) -> bool:
    return (
        len(set(items)) == len(set(hashes)) == len(set(zip(items, hashes, strict=True)))
    )


@property_settings
@given(TEXTS, st.integers(1, 11))
def test_word_and_window_hashes_match_iff_values_are_equal(texts, window_size):
    words = TokenizedTexts(
        pa.array(["sliced off", *texts], pa.string())[1:], CASE_SENSITIVE_TABLE
    )
    expected = [word for text in texts for word in brute_force.words(text)]
    assert words.strings(np.arange(len(words))).to_pylist() == expected
    assert words.counts.tolist() == [len(brute_force.words(text)) for text in texts]
    assert hashes_match_equality(expected, words.hashes())
    assert hashes_match_equality(
        brute_force.windows(expected, window_size),
        rolling_hashes(words.hashes(), window_size),
    )


@property_settings
@given(TEXTS, st.integers(1, 50))
def test_split_batches_keeps_texts_intact(texts, limit):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    assert [
        text
        for chunk in split_batches([batch], limit)
        for text in chunk["text"].to_pylist()
    ] == texts


@property_settings
@given(
    st.lists(st.lists(INTEGERS, max_size=8), min_size=1, max_size=4),
    st.integers(1, 300),
)
def test_scatter_gather_round_trip(partitions, n_shards):
    inputs = [np.array(values, np.int64) for values in partitions]
    shuffle = exchange.Exchange(n_shards, "value")
    batches = [
        shuffle.scatter(mix64(values.view(np.uint64)), values) for values in inputs
    ]
    hashes, values = shuffle.gather(pa.Table.from_batches(batches))
    assert (
        sorted(values) == sorted(np.concatenate(inputs))
        and (mix64(values.view(np.uint64)) == hashes).all()
    )


@property_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 5) | st.integers(0, 2**64 - 1), st.integers(0, 3)),
        max_size=30,
    )
)
def test_duplicate_hashes_map_to_earliest_entry(entries):
    hashes, order = np.array(entries, np.uint64).reshape(-1, 2).T
    earliest = [
        min(np.flatnonzero(hashes == value), key=order.__getitem__) for value in hashes
    ]
    assert dict(zip(*exchange.find_duplicate_hashes(hashes, order))) == {
        i: j for i, j in enumerate(earliest) if i != j
    }


def test_two_stage_shuffle_reaches_same_shards_with_fewer_rows(spark, monkeypatch):
    monkeypatch.setattr(exchange, "MAX_DIRECT_SHARDS", 10)
    shuffle = exchange.Exchange(103, "value")
    partitions = np.arange(4000).reshape(8, -1)
    packed = pa.Table.from_batches(
        shuffle.scatter(values.view(np.uint64), -values) for values in partitions
    )
    assert len(packed) == 8 * 11

    def unpack_shard(key, shard):
        _, values = shuffle.gather(shard)
        return pa.table({"shard": [key[0].as_py()] * len(values), "value": values})

    actual = shuffle.deliver(spark.createDataFrame(packed)).applyInArrow(
        unpack_shard, "shard long, value long"
    )
    assert sorted(actual.collect()) == sorted(
        (value % 103, -value) for value in range(4000)
    )
