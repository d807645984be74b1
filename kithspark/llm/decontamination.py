"""Detect benchmark contamination in training documents using winnowing.

The fingerprint of a word window is the minimum hash of its k-grams. It depends only on the window, so
a document containing a benchmark window is guaranteed to have its fingerprint. Adjacent windows usually
share a fingerprint, and only the distinct ones are looked up. Each hit is expanded to the surrounding
windows, which are joined to the benchmark windows on fingerprint and words.

Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A non-empty item
shorter than the window size counts as one window. Null texts have no words. Duplicate items count once,
and an item with a null ID contributes to spans but is not listed. Every document row, including duplicates
and rows with a null ID, gets a result based on its full text, whatever other columns it has. Empty input
produces empty output, and an empty benchmark matches nothing.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithspark.llm.corpus import (
    DOC_KEY_TYPE,
    EMPTY_SPANS_SQL,
    select_keyed_texts,
    merge_spans,
    anti_join_docs,
)
from kithspark.llm.storage import settle
from kithspark.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    split_batches,
    concat_ranges,
    run_start_mask,
    rolling_hashes,
)
from kithspark.plans.scratch import save_with_metrics
from kithspark.plans.skew import skew_join

# Maximum number of 64-bit blocks in the Bloom filter of benchmark fingerprints that prefilters documents.
# A larger benchmark only lets more false positives through to the join.
MAX_SCREEN_CELLS = 1 << 22
# Fingerprint bit offsets that select the bits to set within a block; the lowest bits select the block.
SCREEN_SHIFTS = (22, 28, 34, 40, 46)

_WINDOW = ["fingerprint", "words"]

Batches = Iterator[pa.RecordBatch]


def compute_fingerprints(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum k-gram hash of each sliding window of ``length`` words, with k = ceil(length / 2)."""
    k = (length + 1) // 2
    min_hashes = rolling_hashes(hashes, k)
    n_covered = 1
    n_kgrams = length - k + 1
    while n_covered < n_kgrams:
        step = min(n_covered, n_kgrams - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered += step
    return min_hashes


def _window_texts(words: TokenizedTexts, starts: np.ndarray, length: int) -> pa.Array:
    word_columns = (
        words.strings(starts + offset).cast(pa.string()) for offset in range(length)
    )
    return pc.binary_join_element_wise(*word_columns, " ")


def _extract_benchmark_windows(batches: Batches, window: int) -> Batches:
    for chunk in split_batches(batches):
        words = TokenizedTexts(chunk["text"], ALPHANUMERIC_TABLE)
        hashes = words.hashes()
        lengths = np.minimum(words.counts, window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            row_indices, starts = words.windows(length)
            row_indices, starts = (
                row_indices[lengths[row_indices] == length],
                starts[lengths[row_indices] == length],
            )
            yield pa.record_batch(
                {
                    "item_id": chunk["item_id"].take(row_indices),
                    "length": np.full(len(row_indices), length),
                    "fingerprint": compute_fingerprints(hashes, length)[starts].view(
                        np.int64
                    ),
                    "words": _window_texts(words, starts, length),
                }
            )


def _build_prefilter(windows_df: DataFrame, n_windows: int) -> np.ndarray:
    bloom_filter = np.zeros(
        min(1 << n_windows.bit_length(), MAX_SCREEN_CELLS), np.int64
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
        for shift in SCREEN_SHIFTS
    )
    block_index = F.expr(f"fingerprint & {len(bloom_filter) - 1}")
    blocks = (
        windows_df.groupBy(block_index).agg(F.expr(f"bit_or({bitmask_sql})")).toArrow()
    )
    bloom_filter[blocks[0].to_numpy()] = blocks[1].to_numpy()
    return bloom_filter.view(np.uint64)


def _apply_prefilter(fingerprints: np.ndarray, screen: np.ndarray) -> np.ndarray:
    """Return the indices of the fingerprints that pass the benchmark's Bloom filter, ``screen``."""
    blocks = screen[(fingerprints & np.uint64(len(screen) - 1)).view(np.int64)]
    candidates = np.arange(len(fingerprints))
    for shift in SCREEN_SHIFTS:
        candidates = candidates[
            blocks[candidates] >> (fingerprints[candidates] >> shift & 63) & 1 == 1
        ]
    return candidates


def _extract_candidate_windows(
    batches: Batches, lengths: list[int], screen: Broadcast
) -> Batches:
    """Yield one ``n_words`` row per document, and one row per window that passes the Bloom filter."""
    for chunk in split_batches(batches):
        words = TokenizedTexts(chunk["text"], ALPHANUMERIC_TABLE)
        hashes = words.hashes()
        nulls = pa.nulls(len(chunk), pa.int64())
        word_counts = pa.record_batch(
            [
                chunk["doc_key"],
                words.counts,
                nulls,
                nulls,
                nulls,
                nulls.cast(pa.string()),
            ],
            ["doc_key", "n_words", "start", "end", *_WINDOW],
        )
        yield word_counts
        for length in lengths:
            fingerprints = compute_fingerprints(hashes, length)
            run_offsets = np.append(
                np.flatnonzero(run_start_mask(fingerprints)), len(fingerprints)
            )
            hits = _apply_prefilter(fingerprints[run_offsets[:-1]], screen.value)
            starts = concat_ranges(
                run_offsets[hits], run_offsets[hits + 1] - run_offsets[hits]
            )
            row_indices = np.searchsorted(words.first, starts, "right") - 1
            within_doc = starts + length <= words.first[row_indices + 1]
            row_indices = row_indices[within_doc]
            starts = starts[within_doc]
            columns = [
                chunk["doc_key"].take(row_indices),
                pa.nulls(len(row_indices), pa.int64()),
                starts - words.first[row_indices],
                starts - words.first[row_indices] + length,
                fingerprints[starts].view(np.int64),
                _window_texts(words, starts, length),
            ]
            yield pa.record_batch(columns, word_counts.schema.names)


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return document word counts, occurrences of benchmark windows, and the window-to-item mapping."""
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    item_windows_df = benchmark.select("item_id", "text").mapInArrow(
        partial(_extract_benchmark_windows, window=window),
        f"item_id {id_type}, length long, fingerprint long, words string",
    )
    item_windows_df, metrics = save_with_metrics(
        settle,
        item_windows_df.distinct(),
        n=F.count("*"),
        lengths=F.collect_set("length"),
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_prefilter(item_windows_df, metrics["n"])
    )
    scanned_df = settle(
        select_keyed_texts(docs).mapInArrow(
            partial(
                _extract_candidate_windows,
                lengths=sorted(metrics["lengths"]),
                screen=bloom_filter,
            ),
            f"doc_key {DOC_KEY_TYPE}, n_words long, start long, end long, fingerprint long, words string",
        )
    )
    hits_df = skew_join(
        scanned_df.filter("n_words IS NULL"),
        item_windows_df.select(_WINDOW).distinct(),
        _WINDOW,
    )
    return (
        scanned_df.filter("n_words IS NOT NULL").select("doc_key", "n_words"),
        hits_df,
        item_windows_df,
    )


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return each document row's overlap with a benchmark that has ``item_id`` and ``text`` columns.

    Output columns: ``doc_id``, ``n_words``, the word ``spans`` covered by matching benchmark windows,
    their total length ``n_hit``, and the sorted ``item_ids`` of the matching items.
    """
    word_counts_df, hits_df, item_windows_df = _find_benchmark_matches(
        docs, benchmark, window
    )
    matched_df = skew_join(
        hits_df.select("doc_key", *_WINDOW).distinct(), item_windows_df, _WINDOW
    )
    matched_df = matched_df.groupBy("doc_key").agg(
        F.collect_set("item_id").alias("item_ids")
    )
    findings_df = merge_spans(hits_df).join(matched_df, "doc_key")
    return skew_join(word_counts_df, findings_df, "doc_key", "left").selectExpr(
        "doc_key.doc_id",
        "n_words",
        "nvl(aggregate(spans, 0L, (n, span) -> n + span.end - span.start), 0) AS n_hit",
        f"nvl(spans, {EMPTY_SPANS_SQL}) AS spans",
        "nvl(sort_array(item_ids), array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the documents that contain no benchmark window."""
    _, hits_df, _ = _find_benchmark_matches(docs, benchmark, window)
    return anti_join_docs(docs, hits_df.select("doc_key").distinct())
