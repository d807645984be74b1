"""N-gram counting over sorted streams, using only merge sorts and merge joins (after Heafield et al., 2013).

A phrase's *key* is its corpus partition tag followed by its words, each with a trailing space. In byte
order, a key immediately precedes all keys it is a prefix of. A single pass over sorted keys can therefore
sum a phrase's occurrences, or propagate its count to its extensions, with only the current phrase in memory.

Streams are range-partitioned on sampled keys, and Spark sorts each range on disk. A boundary may fall among
the keys of a common word or phrase, so hot keys do not cause skew; the few phrases that span a boundary
are merged afterwards. Sampling affects only how work is distributed, never the counts.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithspark.llm.storage import settle
from kithspark.llm.words import SPACE, counts_to_offsets, split_batches
from kithspark.plans.parallel import get_shuffle_partitions

BREAK = 0x0A
# Delimiters that end a text segment. Phrases never span segments.
PIECE_ENDS = b".,;:!?\n\v\f\r"
_ALPHABET = bytes.maketrans(PIECE_ENDS + b"\t", b"\n" * len(PIECE_ENDS) + b" ").lower()

# Bytes of text sorted in memory per run, and bytes of sorted runs read per merge step.
RUN_BYTES = 1 << 20
MERGE_BYTES = 3 << 20
# Pages are sized so that buffering one page per run takes about this many entries in total.
HELD_ENTRIES = 300_000
# Target range sizes, and a cap on the size-based range count that limits the sample and boundary arrays.
TEXT_BYTES_PER_RANGE = 16 << 20
PHRASES_PER_RANGE = 1_000_000
MAX_RANGES = 20_000
SAMPLES_PER_RANGE = 20
SAMPLE_BYTES = 80

_PAGES = "range int, first binary, text binary, counts binary"


def _range_count(df: DataFrame, target_ranges: int) -> int:
    return max(get_shuffle_partitions(df.sparkSession), min(target_ranges, MAX_RANGES))


def _compute_range_bounds(sample: Iterable[bytes], n_ranges: int) -> np.ndarray:
    """Return up to ``n_ranges - 1`` keys that split the sample evenly, each an inclusive lower bound."""
    sorted_keys = sorted(sample)
    bounds = {
        sorted_keys[len(sorted_keys) * i // n_ranges]
        for i in range(1, n_ranges)
        if sorted_keys
    }
    return np.array(sorted(bounds), object)


def _buffer_to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the bytes between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _binary_array_to_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offsets of a non-empty array; the inverse of :func:`_buffer_to_binary_array`."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(values.buffers()[2], np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _concat_columns(*columns: pa.Array | bytes) -> pa.Array:
    parts = (
        pa.scalar(c, pa.large_binary()) if isinstance(c, bytes) else c
        for c in (*columns, b"")
    )
    return pc.binary_join_element_wise(*parts, null_handling="replace")


def _run_starts(sorted_keys: pa.Array) -> np.ndarray:
    return np.flatnonzero(
        np.append(True, pc.not_equal(sorted_keys[1:], sorted_keys[:-1]).to_numpy(False))
    )


def _sort_and_sum(keys: pa.Array, counts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    order = pc.sort_indices(keys)
    keys = keys.take(order)
    starts = _run_starts(keys)
    return keys.take(starts), np.add.reduceat(counts[order.to_numpy()], starts)


def _extract_phrase_keys(chunk: pa.RecordBatch, max_words: int) -> pa.Array:
    """Return the newline-terminated key of the longest phrase starting at each word of the texts."""
    raw, text_offsets = _binary_array_to_buffer(
        _concat_columns(chunk["text"].cast(pa.large_binary()), b"\n")
    )
    data = np.frombuffer(raw.tobytes().translate(_ALPHABET), np.uint8)
    in_word = (data != SPACE) & (data != BREAK)
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    space_delimited = np.where(in_word, data, np.uint8(SPACE))
    in_word[ends] = True
    words = _buffer_to_binary_array(
        space_delimited[in_word], counts_to_offsets(ends + 1 - starts)
    )

    positions = np.arange(len(words))
    segment_ids = np.append(
        np.searchsorted(np.flatnonzero(data == BREAK), starts), np.full(max_words, -1)
    )
    next_words = (
        words.take(
            pa.array(
                positions + shift,
                mask=segment_ids[positions + shift] != segment_ids[positions],
            )
        )
        for shift in range(1, max_words)
    )
    row_indices = np.repeat(
        np.arange(len(chunk)), np.diff(np.searchsorted(starts, text_offsets))
    )
    return _concat_columns(
        chunk["tag"].cast(pa.large_binary()).take(row_indices),
        words,
        *next_words,
        b"\n",
    )


def _split_into_pages(
    run: pa.Array, counts: np.ndarray, bounds: np.ndarray, page_entries: int
) -> pa.RecordBatch:
    """Split a sorted run into one row per page of at most ``page_entries`` entries, all in the same range."""
    split_indices = np.searchsorted(run.to_numpy(False), bounds)
    page_offsets = np.unique(
        np.concatenate(
            [split_indices, np.arange(0, len(run), page_entries), [len(run)]]
        )
    )
    data, key_offsets = _binary_array_to_buffer(run)
    columns = {
        "first": run.take(page_offsets[:-1]),
        "text": _buffer_to_binary_array(data, key_offsets[page_offsets]),
        "counts": _buffer_to_binary_array(
            counts.astype(np.uint32).view(np.uint8), 4 * page_offsets
        ),
    }
    range_ids = np.searchsorted(split_indices, page_offsets[:-1], side="right").astype(
        np.int32
    )
    return pa.record_batch(
        {
            "range": range_ids,
            **{name: c.cast(pa.binary()) for name, c in columns.items()},
        }
    )


def _merge_sorted_pages(
    pages: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Merge pages ordered by first key into consecutive chunks of one sorted stream.

    No later page has a key below the current page's first key, so at most one page per run stays buffered.
    """
    keys = pa.array([], pa.large_binary())
    counts = np.zeros(0, np.int64)
    for chunk in split_batches(pages, MERGE_BYTES):
        data, _ = _binary_array_to_buffer(chunk["text"])
        keys = pa.concat_arrays(
            [
                keys,
                _buffer_to_binary_array(
                    data, np.append(0, np.flatnonzero(data == BREAK) + 1)
                ),
            ]
        )
        counts = np.append(
            counts, _binary_array_to_buffer(chunk["counts"])[0].view(np.uint32)
        )
        is_final = pc.less_equal(
            keys, chunk["first"][-1].cast(pa.large_binary())
        ).to_numpy(False)
        yield _sort_and_sum(keys.filter(is_final), counts[is_final])
        keys = keys.filter(~is_final)
        counts = counts[~is_final]
    if len(keys):
        yield _sort_and_sum(keys, counts)


def _aggregate_prefix_counts(
    keys: pa.Array, counts: np.ndarray, min_count: int
) -> Iterator[pa.RecordBatch]:
    """Sum a sorted chunk's counts by prefixes of 0, 1, 2, ... words, pruning those below ``min_count``.

    The first and last prefix of each length may continue in another chunk, so they are always kept and
    flagged ``is_partial``.
    """
    data, offsets = _binary_array_to_buffer(keys)
    spaces = np.flatnonzero(data == SPACE)
    first_space = np.searchsorted(spaces, offsets)
    lengths = np.diff(first_space) - 1
    indices = np.arange(len(keys))
    n_words = 0
    while len(indices):
        spans = np.column_stack(
            [offsets[indices], spaces[first_space[indices] + n_words] + 1]
        ).ravel()
        prefixes = _buffer_to_binary_array(data, spans).take(
            np.arange(0, len(spans), 2)
        )
        starts = _run_starts(prefixes)
        sums = np.add.reduceat(counts[indices], starts)
        is_partial = (starts == 0) | (starts == starts[-1])
        keep_mask = is_partial | (sums >= min_count)
        prefix_keys = prefixes.take(starts[keep_mask]).cast(pa.binary())
        yield pa.record_batch(
            {
                "key": prefix_keys,
                "count": sums[keep_mask],
                "is_partial": is_partial[keep_mask],
            }
        )
        indices = indices[np.repeat(keep_mask, np.diff(starts, append=len(indices)))]
        indices = indices[lengths[indices] > n_words]
        n_words += 1


def _merge_partial_aggregates(
    df: DataFrame, column: str, agg_func: Callable[[str], Column]
) -> DataFrame:
    """Aggregate ``column`` over the few ``is_partial`` rows, grouping by all other columns."""
    df = settle(df)
    final_df, partial_df = (
        df.filter(F.col("is_partial") == flag).drop("is_partial")
        for flag in (False, True)
    )
    return final_df.unionByName(
        partial_df.groupBy(*partial_df.drop(column).columns).agg(
            agg_func(column).alias(column)
        )
    )


def count_phrases(texts_df: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """Return the ``key`` and ``count`` of every frequent phrase in rows of non-null ``part`` and ``text``.

    The empty phrase is included; its count is the total number of words in that ``part``.
    """
    texts_df = texts_df.selectExpr(
        "concat(url_encode(part), ' ') AS tag", "binary(text) AS text"
    )
    n_bytes = texts_df.agg(F.sum(F.length("text"))).first()[0] or 0
    n_ranges = _range_count(texts_df, n_bytes // TEXT_BYTES_PER_RANGE)
    stride = n_bytes // (n_ranges * SAMPLES_PER_RANGE) + 1
    snippets_df = (
        texts_df.withColumn("start", F.expr(f"1 + bigint(rand(0) * {stride})"))
        .filter("start <= length(text)")
        .withColumn(
            "start", F.expr(f"explode(sequence(start, length(text), {stride}))")
        )
        .selectExpr("tag", f"substring(text, start, {SAMPLE_BYTES}) AS text")
    )
    sampled_keys = (
        _extract_phrase_keys(chunk, max_words)
        for chunk in split_batches(snippets_df.toArrow().to_batches())
    )
    bounds = _compute_range_bounds(
        (key for keys in sampled_keys for key in keys.to_pylist()), n_ranges
    )
    page_entries = max(HELD_ENTRIES * RUN_BYTES // max(n_bytes, RUN_BYTES), 1)

    def build_sorted_runs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, RUN_BYTES):
            if len(keys := _extract_phrase_keys(chunk, max_words)):
                yield _split_into_pages(
                    *_sort_and_sum(keys, np.ones(len(keys), np.int64)),
                    bounds,
                    page_entries,
                )

    def merge_and_count(pages: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _merge_sorted_pages(pages):
            yield from _aggregate_prefix_counts(keys, counts, min_count)

    pages = (
        texts_df.mapInArrow(build_sorted_runs, _PAGES)
        .repartitionById(n_ranges, "range")
        .sortWithinPartitions("first")
    )
    sums_df = pages.mapInArrow(
        merge_and_count, "key binary, count long, is_partial boolean"
    )
    counts = _merge_partial_aggregates(
        sums_df.withColumn("key", F.col("key").cast("string")), "count", F.sum
    )
    return counts.filter(F.col("count") >= min_count)


def _merge_join_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge-join each key to its prefixes, keeping one cursor per phrase length over the sorted keys.

    At any row, the cursor for each shorter length points to that row's prefix. Rows under the cursors at
    the end of a batch are carried over, because the next batch may contain more of their extensions.
    """
    carryover = None
    for batch in filter(len, batches):
        rows = (
            batch
            if carryover is None
            else pa.concat_batches([carryover.select(batch.schema.names), batch])
        )
        lengths, counts, extensions = (
            np.array(rows[name]) for name in ("n_words", "count", "extension")
        )
        positions = np.arange(len(rows))
        ngram_orders = np.arange(lengths.max() + 1)
        cursors = np.maximum.accumulate(
            np.where(lengths[:, None] == ngram_orders, positions[:, None], 0)
        )
        nonempty = positions[lengths > 0]
        np.maximum.at(
            extensions, cursors[nonempty, lengths[nonempty] - 1], counts[nonempty]
        )
        prefix_counts = counts[cursors[ngram_orders < lengths[:, None]]]
        field_index = rows.schema.get_field_index("extension")
        rows = rows.set_column(
            field_index, rows.schema.field(field_index), pa.array(extensions)
        )
        rows = rows.append_column(
            "beginnings",
            pa.ListArray.from_arrays(counts_to_offsets(lengths), prefix_counts),
        )
        is_carryover = np.isin(positions, cursors[-1, : lengths[-1] + 1])
        carryover = rows.filter(is_carryover)
        yield rows.filter(~is_carryover)
    if carryover is not None:
        yield carryover


def join_prefixes_and_extensions(counts: DataFrame, n_rows: int) -> DataFrame:
    """Join ``n_rows`` rows of ``key``, ``count`` and ``extension`` to their prefixes and extensions.

    ``beginnings[k]`` is the count of a key's k-word prefix, and ``extension`` is raised to the maximum count
    of any key that appends one word to it. Other columns are preserved. The input must contain every prefix
    of every key; a key whose extensions span several ranges is replicated to each of them.
    """
    n_ranges = _range_count(counts, n_rows // PHRASES_PER_RANGE)
    sample = counts.sample(min(n_ranges * SAMPLES_PER_RANGE / max(n_rows, 1), 1.0), 0)
    sample = sample.select(
        F.substring(F.col("key").cast("binary"), 1, SAMPLE_BYTES)
    ).toArrow()
    bounds = _compute_range_bounds(sample[0].to_pylist(), n_ranges)

    @F.arrow_udf("int")
    def get_range_id(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(bounds, keys.to_numpy(False), side="right"), pa.int32()
        )

    # 0xFF is greater than any UTF-8 byte, so appending it gives an upper bound on all extensions of a key.
    range_ids = F.sequence(
        get_range_id(F.expr("binary(key)")),
        get_range_id(F.expr("concat(binary(key), X'FF')")),
    )
    sorted_df = (
        counts.withColumn("reach", range_ids)
        .selectExpr(
            *counts.columns, "size(reach) > 1 AS is_partial", "explode(reach) AS range"
        )
        .repartitionById(n_ranges, "range")
        .sortWithinPartitions("key")
        .selectExpr(
            *counts.columns,
            "is_partial",
            "length(key) - length(replace(key, ' ')) - 1 AS n_words",
        )
    )
    schema = f"{sorted_df.schema.toNullable().toDDL()}, beginnings array<long>"
    return _merge_partial_aggregates(
        sorted_df.mapInArrow(_merge_join_prefixes, schema).drop("n_words"),
        "extension",
        F.max,
    )


def key_part(key: Column) -> Column:
    """Return the corpus partition (``part``) encoded in a key."""
    return F.url_decode(F.substring_index(key, " ", 1))


def key_words(key: Column) -> Column:
    """Return the words of a key as an array."""
    fields = F.split(key, " ")
    return F.slice(fields, 2, F.size(fields) - 2)


def reverse_key_words(key: Column) -> Column:
    """Reverse the words of a key, converting between prefix and suffix sort order."""
    return F.concat_ws(
        " ", F.substring_index(key, " ", 1), F.reverse(key_words(key)), F.lit("")
    )
