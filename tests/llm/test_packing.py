"""Tests for tokenization and sequence packing: exact round trips, and differencing against textbook Karmarkar-Karp."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kithspark.llm.packing import (
    partition_by_differencing,
    fill_gaps,
    pack_windows,
    pack,
    assemble_sequences,
)
from kithspark.llm.storage import settle
from kithspark.llm.tokens import (
    Encoder,
    WordCache,
    tokenize_into_pieces,
    with_token_ids,
)
from kithspark.llm.words import TokenizedTexts
from kithspark.plans.small import create_small_df
from tests.helpers import as_multiset
from tests.llm.corpora import make_documents_df, edge_case_texts


def reference_window_loads(lengths: list[int], n_windows: int) -> list[int]:
    partitions = [[0] * (n_windows - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        *partitions, a, b = sorted(partitions, key=lambda loads: loads[-1] - loads[0])
        partitions.append(sorted(x + y for x, y in zip(a, reversed(b))))
    return partitions[0]


@pytest.mark.parametrize("n_windows", [1, 2, 3, 17, 60])
def test_differencing_loads_match_reference(n_windows):
    lengths = random.Random(n_windows).sample(range(1, 10**12), 60)
    windows, max_load = partition_by_differencing(lengths, n_windows)
    assert sorted(np.bincount(windows, lengths)) == reference_window_loads(
        lengths, n_windows
    )
    assert max_load == np.bincount(windows, lengths).max()


@pytest.mark.parametrize(
    "lengths, n_windows", [([5], 1), ([10] * 4, 4), ([4] * 99, 50), ([6, 4, 5, 5], 2)]
)
def test_window_count_increases_until_all_pieces_fit(lengths, n_windows):
    loads = np.bincount(pack_windows(lengths, 10), lengths)
    assert len(loads) == n_windows and loads.max() <= 10


def test_typical_lengths_need_under_one_percent_padding():
    lengths = (
        np.random.default_rng(0).lognormal(6.3, 1.1, 4000).astype(int) % 4096 + 1
    ).tolist()
    loads = np.bincount(pack_windows(lengths, 4096), lengths)
    assert loads.max() <= 4096 and loads.mean() > 0.99 * 4096


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=200))
def test_windows_are_non_empty_and_within_capacity(lengths):
    loads = np.bincount(pack_windows(lengths, 20), lengths)
    assert 0 < loads.min() and loads.max() <= 20


@pytest.mark.parametrize(
    "shortest, longest", [(1400, 1400), (2049, 2049), (2100, 3000)]
)
def test_poorly_packed_pieces_are_split_to_reach_one_percent_padding(shortest, longest):
    lengths = np.random.default_rng(0).integers(shortest, longest + 1, 2000)
    windows = pack_windows(lengths.tolist(), 4096)
    assert np.bincount(windows, lengths).mean() < 0.7 * 4096
    parts = fill_gaps(lengths, windows, 4096, 0.01)
    assert np.bincount(parts.windows, parts.lengths).mean() >= 0.99 * 4096
    assert np.mean(np.bincount(parts.pieces) == 1) >= 0.5


def test_well_packed_pieces_are_not_split():
    lengths = np.random.default_rng(0).lognormal(6.3, 1.1, 4000).astype(int) % 4096 + 1
    parts = fill_gaps(lengths, pack_windows(lengths.tolist(), 4096), 4096, 0.01)
    assert sorted(parts.pieces) == list(range(len(lengths)))


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=200))
def test_fill_gaps_places_each_token_once_in_minimum_windows(lengths):
    parts = fill_gaps(np.array(lengths), pack_windows(lengths, 20), 20, 0)
    tokens = [
        (piece, offset + i)
        for piece, offset, length, _ in zip(*parts)
        for i in range(length)
    ]
    assert sorted(tokens) == [
        (piece, i) for piece, length in enumerate(lengths) for i in range(length)
    ]
    loads = np.bincount(parts.windows, parts.lengths)
    assert (
        len(loads) == -(-sum(lengths) // 20)
        and parts.lengths.min() > 0
        and loads.max() <= 20
    )


def test_split_pieces_round_trip_token_ids(spark):
    ids_by_doc = {
        n: np.arange(100 * n, 100 * n + 33, dtype="<u4").tobytes() for n in range(300)
    }
    rows = [(doc_id, 64, 33, token_ids) for doc_id, token_ids in ids_by_doc.items()]
    packed_df = pack(
        create_small_df(
            spark, rows, "doc_id bigint, start int, length int, ids binary"
        ),
        64,
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df, 64).collect()
    }
    reassembled = dict.fromkeys(ids_by_doc, b"")
    for part in packed_df.orderBy("start").collect():
        assert part.start == 64 + len(reassembled[part.doc_id]) // 4
        reassembled[part.doc_id] += sequences[part.sequence_id][4 * part.offset :][
            : 4 * part.length
        ]
    assert reassembled == ids_by_doc and 33 * len(rows) >= 0.99 * 64 * len(sequences)


def test_token_ids_added_after_packing_match_ids_carried_through_packing(spark):
    tokenizer_args = (
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        2,
        128,
    )
    rows = [(n % 3 or None, f"{n % 20} " + "word " * 200) for n in range(80)]
    docs = make_documents_df(spark, [*rows, (5, None)])
    pieces_df = tokenize_into_pieces(docs, *tokenizer_args)
    plan_df = settle(pack(pieces_df.drop("ids"), 128))
    assert not plan_df.filter("is_cut AND start > 128").isEmpty()
    packed_df = pack(pieces_df, 128)
    assert as_multiset(
        with_token_ids(plan_df, docs, *tokenizer_args).select(*packed_df.columns)
    ) == as_multiset(packed_df)


@pytest.mark.parametrize("pad_all, padded", [(False, [1, 8, 4, 8, 8]), (True, [8] * 5)])
def test_power_of_two_lengths_are_padded_only_with_pad_all(spark, pad_all, padded):
    rows = [(n, 0, n, bytes(4 * n)) for n in (1, 3, 4, 6, 8)]
    packed_df = create_small_df(
        spark, rows, "sequence_id bigint, offset bigint, length bigint, ids binary"
    )
    assert [
        len(row.ids) // 4
        for row in sorted(assemble_sequences(packed_df, 8, pad_all=pad_all).collect())
    ] == padded


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_sequences_round_trip_token_ids_of_every_document(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = [
        *edge_case_texts(),
        (None, "a ^ b x^ ^^ <|endoftext|>e \u0301 ΟΔΟΣ İ it 's\u2003x\x1cy 12"),
    ]
    pieces_df = tokenize_into_pieces(make_documents_df(spark, rows), path, 2, 128)
    packed_df = pack(pieces_df, 128, pieces_per_batch=200, max_padding=0.6)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 128, pad_id=7, pad_all=True).collect()
    }
    pieces = packed_df.collect()

    def get_token_ids(piece) -> list[int]:
        return np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ].tolist()

    tokenizer = Tokenizer.from_file(path)
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [2])
        for doc_id, text in rows
    ]
    assert as_multiset(
        (row.doc_id, row.start, row.doc_tokens, *get_token_ids(row)) for row in pieces
    ) == as_multiset(
        (doc_id, start, len(ids), *ids[start : start + 128])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 128)
    )
    assert sum(row.n_tokens for row in sequences.values()) == sum(
        row.length for row in pieces
    )
    assert all(
        row.ids[4 * row.n_tokens :] == b"\7\0\0\0" * (128 - row.n_tokens)
        for row in sequences.values()
    )


@pytest.mark.parametrize(
    "keeps_case, added", [(False, []), (True, []), (False, ["sa"])]
)
def test_encoder_matches_tokenizer_for_words_sharing_a_stem(keeps_case, added):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    if keeps_case:
        tokenizer.normalizer = None
    tokenizer.add_tokens(added)
    encoder = Encoder(tokenizer.to_str())
    rng = random.Random(1)
    fragments = [
        *"aAJsÉßÿİΣ×7'^.,;:!?   \n\xa0\u030c\u0301",
        "The",
        "the",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    for n_texts in (0, 1, 2000, 2000):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(n_texts)
        ]
        actual = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder.encode(pa.array(texts, pa.string()))
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_word_cache_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts, "hashes", lambda words: np.zeros(len(words), np.uint64)
    )
    cache = WordCache()
    for words in (["a", "b"], ["c", "b", "a"]):
        ids = cache.get(
            pa.array(words, pa.large_string()), lambda misses: misses.cast(pa.binary())
        )
        assert ids.to_pylist() == [word.encode() for word in words]


def test_pack_ignores_input_order_and_rejects_oversized_pieces(spark):
    rows = [(n, 0, n * 7 % 10 + 1, "stale") for n in range(90)]
    pieces_df = create_small_df(
        spark, rows, "doc_id bigint, start bigint, length bigint, offset string"
    )
    assert as_multiset(pack(pieces_df, 10, 20)) == as_multiset(
        pack(pieces_df.repartition(5), 10, 20)
    )
    with pytest.raises(ValueError, match="9 pieces"):
        pack(pieces_df, 9)
