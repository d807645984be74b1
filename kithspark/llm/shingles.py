"""Build per-document sets of word n-grams (shingles) for the Jaccard join. This code runs on executors.

Each n-gram is represented by its 64-bit hash, and hash order defines the global n-gram order. Each set
is identified by its ``set_key``, a 64-bit hash of its n-grams.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kithspark.llm.exchange import SENDER_BYTES, Exchange, find_duplicate_hashes
from kithspark.llm.words import (
    LOWERCASE_TABLE,
    TokenizedTexts,
    counts_to_offsets,
    split_batches,
    mix64,
    concat_ranges,
    rolling_hashes,
)

# Signature length in 64-bit words. Each bit covers one range of the n-gram hash space.
SIGNATURE_WORDS = 8
# Sentinel owner key for an n-gram known to occur in multiple sets. It equals the key of the empty set.
SHARED = 0

Batches = Iterator[pa.RecordBatch]


class ShingleSets:
    """Distinct n-grams for a batch of texts, sorted by text: ``shingles[i]`` belongs to text ``rows[i]``."""

    def __init__(self, texts: pa.Array, length: int):
        words = TokenizedTexts(texts, LOWERCASE_TABLE)
        word_hashes = words.hashes()
        ngram_hashes = np.zeros(len(words), np.uint64)
        window_hashes = rolling_hashes(word_hashes, length)
        ngram_hashes[: len(window_hashes)] = window_hashes
        for n_words in range(1, length):
            is_short = words.counts == n_words
            starts = words.first[:-1][is_short]
            ngram_hashes[starts] = rolling_hashes(
                word_hashes[concat_ranges(starts, words.counts[is_short])], n_words
            )[::n_words]
        counts = np.maximum(words.counts - length + 1, words.counts > 0)
        rows = np.repeat(np.arange(len(texts)), counts)
        shingles = ngram_hashes[concat_ranges(words.first[:-1], counts)]
        duplicate_idx, _ = find_duplicate_hashes(
            shingles + np.repeat(mix64(np.arange(len(texts), dtype=np.uint64)), counts)
        )
        self.rows = np.delete(rows, duplicate_idx)
        self.shingles = np.delete(shingles, duplicate_idx)
        self.sizes = np.bincount(self.rows, minlength=len(texts))
        prefix_sums = np.append(np.uint64(0), np.cumsum(self.shingles))
        self.keys = mix64(np.diff(prefix_sums[counts_to_offsets(self.sizes)])).view(
            np.int64
        )

    def fragments(self, n_fragments: int) -> np.ndarray:
        """Return each n-gram's fragment index, splitting the hash space into ``n_fragments`` equal ranges."""
        return ((self.shingles >> 32) * np.uint64(n_fragments) >> 32).view(np.int64)


def describe_sets(batches: Batches, length: int) -> Batches:
    """Yield ``doc_key``, ``set_key`` and ``size`` for each text."""
    for chunk in split_batches(batches):
        sets = ShingleSets(chunk["text"], length)
        yield pa.record_batch(
            {"doc_key": chunk["doc_key"], "set_key": sets.keys, "size": sets.sizes}
        )


def scatter_leading(
    batches: Batches, length: int, share: float, held: Exchange
) -> Batches:
    """Scatter the n-grams in the lowest ``share`` of the hash space to their shards, with their owner keys.

    N-grams are deduplicated within each chunk before they are sent.
    """
    for chunk in split_batches(batches, SENDER_BYTES):
        sets = ShingleSets(chunk["text"], length)
        leading_idx = np.flatnonzero(sets.shingles >> 32 < int(share * 2**32))
        shingles, owner_keys = _deduplicate_postings(
            sets.shingles[leading_idx], sets.keys[sets.rows[leading_idx]]
        )
        yield held.scatter(shingles, owner_keys)


def count_exclusive_shingles(
    shard: pa.Table, held: Exchange, count_exchange: Exchange
) -> pa.Table:
    """Count the n-grams in a shard that are exclusive to each set, and scatter the counts by set key."""
    _, owner_keys = _deduplicate_postings(*held.gather(shard))
    keys, counts = np.unique(owner_keys[owner_keys != SHARED], return_counts=True)
    return pa.table(count_exchange.scatter(keys.view(np.uint64), counts))


def sum_exclusive_shingles(shard: pa.Table, count_exchange: Exchange) -> pa.Table:
    """Sum the per-shard exclusive n-gram counts into ``n_private`` for each ``set_key``."""
    keys, counts = count_exchange.gather(shard)
    keys, inverse = np.unique(keys.view(np.int64), return_inverse=True)
    return pa.table(
        {"set_key": keys, "n_private": np.bincount(inverse, counts).astype(np.int64)}
    )


def _deduplicate_postings(
    shingles: np.ndarray, owner_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    duplicate_idx, first_idx = find_duplicate_hashes(shingles)
    owner_keys[first_idx[owner_keys[duplicate_idx] != owner_keys[first_idx]]] = SHARED
    return np.delete(shingles, duplicate_idx), np.delete(owner_keys, duplicate_idx)


def cut_sets(batches: Batches, length: int, n_fragments: int) -> Batches:
    """Yield ``set_key``, ``size``, ``segments`` (n-grams grouped by fragment) and ``signature`` for each text.

    The signature stores one parity bit per narrow hash range, set if the range has an odd number of n-grams.
    The Hamming distance between two signatures is a lower bound on the size of the sets' symmetric difference.
    """
    n_bits = 64 * SIGNATURE_WORDS
    for chunk in split_batches(batches):
        sets = ShingleSets(chunk["text"], length)
        n_texts = len(chunk)
        segment_ids = sets.rows * n_fragments + sets.fragments(n_fragments)
        shingles = sets.shingles[np.argsort(segment_ids, kind="stable")].view(np.int64)
        segments = _lists(
            shingles, np.bincount(segment_ids, minlength=n_texts * n_fragments)
        )
        parity = (
            np.bincount(
                sets.rows * n_bits + sets.fragments(n_bits), minlength=n_texts * n_bits
            )
            & 1
        )
        yield pa.record_batch(
            {
                "set_key": sets.keys,
                "size": sets.sizes,
                "segments": _lists(segments, np.full(n_texts, n_fragments)),
                "signature": _lists(
                    np.packbits(parity).view(np.int64),
                    np.full(n_texts, SIGNATURE_WORDS),
                ),
            }
        )


def _flatten_shingles(sets: pa.Table) -> np.ndarray:
    return pc.list_flatten(sets["segments"], recursive=True).to_numpy().view(np.uint64)


def emit_frequency_requests(sets: pa.Table, request_exchange: Exchange) -> pa.Table:
    """Scatter each distinct n-gram in a ``batch`` of sets to its shard, with its frequency in that batch."""
    shingles, counts = np.unique(_flatten_shingles(sets), return_counts=True)
    batch_ids = np.full(len(counts), sets["batch"][0].as_py())
    return pa.table(request_exchange.scatter(shingles, counts, batch_ids))


def emit_frequency_responses(
    shard: pa.Table, request_exchange: Exchange, response_exchange: Exchange
) -> pa.Table:
    """Send each batch the global frequencies of its n-grams that occur in more than one set."""
    shingles, counts, batch_ids = request_exchange.gather(shard)
    duplicate_idx, first_idx = find_duplicate_hashes(shingles)
    np.add.at(counts, first_idx, counts[duplicate_idx])
    counts[duplicate_idx] = counts[first_idx]
    is_shared = counts > 1
    return pa.table(
        response_exchange.scatter(
            shingles[is_shared], counts[is_shared], by=batch_ids[is_shared]
        )
    )


def select_prefix_shingles(
    sets: pa.Table,
    responses: pa.Table,
    response_exchange: Exchange,
    threshold: Fraction,
) -> pa.Table:
    """Apply prefix filtering: select the n-grams that could be the rarest one a set shares with a match.

    The overlap is then limited to the set's n-grams that are at least as frequent, which gives ``reach``,
    an upper bound on the size of the matching set.
    """
    shared_shingles, counts = response_exchange.gather(responses)
    shingles = _flatten_shingles(sets)
    sizes = sets["size"].to_numpy()
    by_frequency_desc = shared_shingles[np.lexsort([shared_shingles, -counts])]
    ranks = pc.index_in(shingles, pa.array(by_frequency_desc))
    rows = np.repeat(np.arange(len(sets)), sizes)[
        ranks.is_valid().to_numpy(zero_copy_only=False)
    ]
    row_rank_keys = np.sort(rows << 32 | ranks.drop_null().to_numpy())
    max_overlap = concat_ranges(1, np.bincount(rows, minlength=len(sets)))
    numerator = threshold.numerator
    denominator = threshold.denominator
    in_prefix = max_overlap * denominator >= sizes[rows] * numerator
    rows = rows[in_prefix]
    return pa.table(
        {
            "shingle": by_frequency_desc[row_rank_keys[in_prefix] & 0xFFFFFFFF].view(
                np.int64
            ),
            "set_key": sets["set_key"].take(rows),
            "size": sizes[rows],
            "reach": max_overlap[in_prefix] * (numerator + denominator) // numerator
            - sizes[rows],
        }
    )


def _lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)
