"""Remove repeated passages using relative Lempel-Ziv parsing.

Documents are split into blocks that overlap by ``window - 1`` words, so every window is contained in one
block. An index of all windows maps each block to its references: the ranges of earlier blocks that contain
its windows. Each block is then greedily factorized against its references and its own preceding words, by
comparing the actual words. Factors of at least ``window`` words are the duplicate spans.

Words are delimited by ASCII whitespace. "Earlier" means a smaller ``doc_id``, or a smaller offset in the
same document. A null text has no words. Duplicate rows are treated as one document and each receives its
result. Rows with a null id cannot be ordered, so they are left unchanged and never used as a source.
Long texts simply produce more blocks, empty input produces empty output, and other columns are ignored.
Ties between factors of equal length are broken in favor of the earliest reference.
"""

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithspark.llm.corpus import (
    DOC_KEY_TYPE,
    EMPTY_SPANS_SQL,
    doc_key,
    merge_spans,
    join_findings,
    replace_text,
)
from kithspark.llm.exchange import (
    SENDER_BYTES,
    Exchange,
    find_duplicate_hashes,
    shard_count,
)
from kithspark.llm.storage import settle
from kithspark.llm.words import (
    CHUNK_BYTES,
    CASE_SENSITIVE_TABLE,
    TokenizedTexts,
    counts_to_offsets,
    split_batches,
    mix64,
    run_start_mask,
    slices_by_size,
    rolling_hashes,
)
from kithspark.plans.parallel import get_shuffle_partitions
from kithspark.plans.skew import skew_join

# Average size of a word plus its separator in typical prose. Only used to size the index.
BYTES_PER_WORD = 6
# Above FEW_SOURCES candidate sources, matching is vectorized, comparing about COMPARED_WORDS words per step.
FEW_SOURCES = 12
COMPARED_WORDS = 2048

_LINK_COLUMNS = ["doc_id", "block", "source_id", "source_block"]
_REFERENCE_COLUMNS = [*_LINK_COLUMNS, "low", "high"]
_FACTOR_COLUMNS = ["start", "end", "source_id", "source_start"]

Batches = Iterator[pa.RecordBatch]


def _index_windows(batches: Batches, window: int, index: Exchange) -> Batches:
    """Send each window's hash and starting word offset to its shard.

    Any earlier occurrence is a valid reference, so duplicates within a chunk are paired with the
    chunk's earliest occurrence under a salted hash. This keeps very common passages from skewing a shard.
    """
    for chunk in split_batches(batches, SENDER_BYTES):
        words = TokenizedTexts(chunk["text"], CASE_SENSITIVE_TABLE)
        rows, starts = words.windows(window)
        hashes = rolling_hashes(words.hashes(), window)[starts]
        ids = chunk["doc_id"].to_numpy()[rows]
        starts = starts - words.first[rows]
        duplicates, earliest = find_duplicate_hashes(hashes, ids)
        hashes[duplicates] = mix64(
            hashes[duplicates] + mix64(ids[earliest].view(np.uint64))
        )
        is_group_start = run_start_mask(earliest)
        yield index.scatter(
            np.append(hashes, hashes[duplicates[is_group_start]]),
            np.append(ids, ids[earliest[is_group_start]]),
            np.append(starts, starts[earliest[is_group_start]]),
        )


def _link_blocks(
    shard: pa.Table, block_words: int, index: Exchange, link_exchange: Exchange
) -> pa.Table:
    """Link the block of each duplicate window in a shard to that window's earliest occurrence.

    Two blocks that share a passage are linked in many shards, so the links are packed for the next shuffle.
    """
    hashes, ids, starts = index.gather(shard)
    duplicates, earliest = find_duplicate_hashes(hashes, ids, starts)
    target_ids = ids[duplicates].view(np.uint64)
    blocks = starts[duplicates] // block_words
    block_keys = mix64(target_ids) + blocks.view(np.uint64)
    # Sort by block, since a block's links compress well when adjacent.
    order = np.argsort(block_keys)
    sources = ids[earliest[order]], starts[earliest[order]]
    return pa.table(
        link_exchange.scatter(
            target_ids[order], blocks[order], *sources, by=block_keys[order]
        )
    )


def _merge_link_ranges(
    shard: pa.Table, window: int, block_words: int, link_exchange: Exchange
) -> pa.Table:
    """Merge each block's links into the word ranges ``[low, high)`` they cover in each source block."""
    ids, blocks, source_ids, starts = link_exchange.gather(shard)
    source_blocks, starts = np.divmod(starts, block_words)
    links = pa.table(
        [ids.view(np.int64), blocks, source_ids, source_blocks], _LINK_COLUMNS
    )
    links = links.append_column("cell", [starts // window]).append_column(
        "start", [starts]
    )
    group_keys = [*_LINK_COLUMNS, "cell"]
    cells = links.group_by(group_keys, use_threads=False).aggregate(
        [("start", "min"), ("start", "max")]
    )
    cells = cells.sort_by([(name, "ascending") for name in group_keys])
    *link_keys, min_start, max_start = (
        cells[name].to_numpy() for name in (*_LINK_COLUMNS, "start_min", "start_max")
    )
    is_range_start = run_start_mask(*link_keys)
    is_range_start[1:] |= min_start[1:] > max_start[:-1] + window
    columns = [column[is_range_start] for column in (*link_keys, min_start)]
    return pa.table(
        [*columns, max_start[np.roll(is_range_start, -1)] + window], _REFERENCE_COLUMNS
    )


def _extract_blocks(batches: Batches, window: int, block_words: int) -> Batches:
    """Yield the text of each document's requested ``blocks``, with words separated by single spaces."""
    for chunk in split_batches(batches):
        words = TokenizedTexts(chunk["text"], CASE_SENSITIVE_TABLE)
        rows = np.repeat(
            np.arange(len(chunk)), pc.list_value_length(chunk["blocks"]).to_numpy()
        )
        blocks = chunk["blocks"].flatten().to_numpy()
        in_bounds = blocks * block_words < words.counts[rows]
        rows, blocks = rows[in_bounds], blocks[in_bounds]
        first = words.first[rows] + blocks * block_words
        last = np.minimum(first + block_words + window - 1, words.first[rows + 1]) - 1
        texts = [
            words.data[start:end].tobytes()
            for start, end in zip(words.starts[first], words.ends[last])
        ]
        texts = [b" ".join(text.split()) if b"  " in text else text for text in texts]
        yield pa.record_batch(
            {
                "doc_key": chunk["doc_key"].take(rows),
                "block": blocks,
                "text": pa.array(texts, pa.string()),
            }
        )


def _longest_match(
    symbols: np.ndarray, ends: np.ndarray, start: int, sources: np.ndarray
) -> tuple[int, int]:
    """Return the source and length of the longest match at ``start``, preferring the first source on ties."""
    if len(sources) <= FEW_SOURCES:
        best_source = 0
        best_length = 0
        end = ends.item(start)
        for source in sources.tolist():
            limit = min(end - start, ends.item(source) - source)
            mismatches = (
                symbols[start : start + limit] != symbols[source : source + limit]
            ).tobytes() + b"\1"
            if (length := mismatches.index(1)) > best_length:
                best_source, best_length = source, length
        return best_source, best_length
    n_matched = 0
    while True:
        step = min(COMPARED_WORDS // len(sources) + 1, ends[start] - start - n_matched)
        positions = sources[:, None] + np.arange(n_matched, n_matched + step)
        matches = (
            symbols[positions] == symbols[start + n_matched : start + n_matched + step]
        )
        matches &= positions < ends[sources, None]
        still_matching = matches.all(axis=1)
        if not still_matching.any():
            lengths = matches.argmin(axis=1)
            return sources[lengths.argmax()], n_matched + lengths.max()
        sources = sources[still_matching]
        n_matched = n_matched + step
        if start + n_matched == ends[start]:
            return sources[0], n_matched


def factorize(
    symbols: np.ndarray,
    window_hashes: np.ndarray,
    ends: np.ndarray,
    begin: int,
    window: int,
) -> Iterator[tuple[int, int, int]]:
    """Greedily factorize ``symbols[begin:]`` against all preceding symbols.

    Yields ``(start, source, length)`` for each factor of at least ``window`` symbols. For each position,
    ``window_hashes`` holds the hash of its window and ``ends`` the end of its block, which no factor
    crosses. After a factor, parsing resumes at the first window that straddles its end. A standard parse
    would resume at the end itself and miss a repeat that it had split into two short factors.
    """
    starts = np.flatnonzero(np.arange(len(symbols)) + window <= ends)
    starts = starts[np.argsort(window_hashes[starts], kind="stable")]
    is_new = run_start_mask(window_hashes[starts])
    earliest = np.flatnonzero(is_new)[np.cumsum(is_new) - 1]
    repeated = np.flatnonzero(~is_new & (starts >= begin))
    repeated = repeated[np.argsort(starts[repeated])]
    positions, cursor = starts[repeated].tolist(), 0
    while cursor < len(positions):
        start = positions[cursor]
        sources = starts[earliest[repeated[cursor]] : repeated[cursor]]
        best_source, best_length = _longest_match(symbols, ends, start, sources)
        if best_length >= window:
            yield start, best_source, best_length
        cursor = bisect_right(positions, start + max(best_length - window, 0))


def _parse_chunk(chunk: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Factorize the last of each row's ``blocks`` against all of the row's blocks, including itself."""
    blocks = chunk["blocks"].flatten()
    bounds = counts_to_offsets(pc.list_value_length(chunk["blocks"]).to_numpy())
    words = TokenizedTexts(blocks.field("text"), CASE_SENSITIVE_TABLE)
    symbols, _ = words.encoded()
    window_hashes = rolling_hashes(mix64(symbols.astype(np.uint64)), window)
    ends = np.repeat(words.first[1:], words.counts)
    all_factors = []
    for low, target_start, high in zip(
        *words.first[np.stack([bounds[:-1], bounds[1:] - 1, bounds[1:]])]
    ):
        factors = factorize(
            symbols[low:high],
            window_hashes[low:high],
            ends[low:high] - low,
            target_start - low,
            window,
        )
        all_factors += [
            (low + start, low + source, length) for start, source, length in factors
        ]
    starts, sources, lengths = np.array(all_factors, np.int64).reshape(-1, 3).T
    block, source_block = np.searchsorted(words.first, [starts, sources], "right") - 1
    doc_offsets = blocks.field("first").to_numpy() - words.first[:-1]
    columns = [
        chunk["doc_key"].take(np.searchsorted(bounds, block, "right") - 1),
        starts + doc_offsets[block],
        starts + doc_offsets[block] + lengths,
        blocks.field("doc_id").take(source_block),
        sources + doc_offsets[source_block],
    ]
    return pa.record_batch(columns, ["doc_key", *_FACTOR_COLUMNS])


def _parse_blocks(batches: Batches, window: int) -> Batches:
    for batch in batches:
        for rows in slices_by_size(batch["n_bytes"].to_numpy(), CHUNK_BYTES):
            yield _parse_chunk(batch[rows], window)


def _find_block_references(
    texts: DataFrame, window: int, block_words: int
) -> DataFrame:
    """Return the source ranges each block is parsed against, including its own if it has internal repeats.

    Each duplicate window adds at most ``window`` words to the ranges, regardless of the number of source blocks.
    """
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = shard_count(
        n_bytes / BYTES_PER_WORD, get_shuffle_partitions(texts.sparkSession)
    )
    index = Exchange(n_shards, "doc_id", "start")
    link_exchange = Exchange(n_shards, "block", "source_id", "start")
    index_windows = partial(_index_windows, window=window, index=index)
    links = index.deliver(texts.mapInArrow(index_windows, index.schema)).applyInArrow(
        lambda shard: _link_blocks(shard, block_words, index, link_exchange),
        link_exchange.schema,
    )
    ranges = link_exchange.deliver(links).applyInArrow(
        lambda shard: _merge_link_ranges(shard, window, block_words, link_exchange),
        ", ".join(f"{name} long" for name in _REFERENCE_COLUMNS),
    )
    return settle(ranges)


def find_duplicate_factors(
    docs: DataFrame, window: int = 50, block_words: int = 256
) -> DataFrame:
    """Return the factors of at least ``window`` words, which cover exactly the windows that also occur earlier.

    Columns: ``doc_key``, the word range ``[start, end)``, and the location of the earlier occurrence in
    ``source_id`` and ``source_start``. ``block_words`` affects performance but not which words are covered.
    """
    if window < 1 or block_words < 1:
        raise ValueError("window and block_words must be positive")
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
        "doc_id IS NOT NULL"
    )
    links = _find_block_references(texts, window, block_words)
    required_blocks = links.select(*_LINK_COLUMNS[:2]).union(
        links.select(*_LINK_COLUMNS[2:])
    )
    required_blocks = required_blocks.groupBy("doc_id").agg(
        F.collect_set("block").alias("blocks")
    )
    required_blocks = join_findings(
        texts, required_blocks, "inner", on="doc_id"
    ).select("doc.*", "blocks")
    blocks = required_blocks.select(doc_key(), "text", "blocks").mapInArrow(
        partial(_extract_blocks, window=window, block_words=block_words),
        f"doc_key {DOC_KEY_TYPE}, block long, text string",
    )
    block_sql = f"struct(doc_key.doc_id, block * {block_words} AS first, text) AS own"
    blocks = settle(blocks.distinct()).selectExpr(
        "doc_key", "doc_key.doc_id", "block", block_sql
    )
    sources = blocks.selectExpr(
        "doc_id AS source_id", "block AS source_block", "own AS source"
    )
    # A block has at most one reference for each window that starts in it.
    excerpt_sql = "substring_index(substring_index(source.text, ' ', int(high)), ' ', int(low - high))"
    range_sql = (
        f"struct(source.doc_id, source.first + low AS first, {excerpt_sql} AS text)"
    )
    ranges = F.expr(
        f"collect_list({range_sql}) FILTER (WHERE source_id != doc_id OR source_block != block)"
    )
    references = (
        skew_join(links, sources, _LINK_COLUMNS[2:])
        .groupBy("doc_id", "block")
        .agg(ranges.alias("sources"))
    )
    return (
        blocks.join(references, ["doc_id", "block"])
        .selectExpr("doc_key", "array_append(sort_array(sources), own) AS blocks")
        .withColumn(
            "n_bytes",
            F.expr("aggregate(blocks, 0L, (n, block) -> n + octet_length(block.text))"),
        )
        .mapInArrow(
            partial(_parse_blocks, window=window),
            ", ".join(
                [
                    f"doc_key {DOC_KEY_TYPE}",
                    *(f"{name} long" for name in _FACTOR_COLUMNS),
                ]
            ),
        )
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text with its word spans and the whitespace after them removed, plus its original ``n_words``."""
    results = []
    for chunk in split_batches([pa.record_batch({"text": texts, "spans": spans})]):
        words = TokenizedTexts(chunk["text"], CASE_SENSITIVE_TABLE)
        has_spans = pc.greater(pc.list_value_length(chunk["spans"]), 0)
        replacements = []
        for row in np.flatnonzero(has_spans):
            text = chunk["text"][row].as_buffer().to_pybytes()
            word_offsets = (
                words.starts[words.first[row] : words.first[row + 1]]
                - words.text_starts[row]
            )
            span_bounds = [
                bound for span in chunk["spans"][row].as_py() for bound in span.values()
            ]
            byte_bounds = [
                0,
                *np.append(word_offsets, len(text))[span_bounds],
                len(text),
            ]
            replacements.append(
                b"".join(
                    text[start:end]
                    for start, end in zip(byte_bounds[::2], byte_bounds[1::2])
                )
            )
        cleaned = pc.replace_with_mask(
            chunk["text"], has_spans, pa.array(replacements, texts.type)
        )
        results.append(
            pa.StructArray.from_arrays(
                [cleaned, pa.array(words.counts)], ["text", "n_words"]
            )
        )
    return pa.concat_arrays(results)


def _with_spans(
    docs: DataFrame, window: int, block_words: int
) -> tuple[DataFrame, Column]:
    spans = merge_spans(find_duplicate_factors(docs, window, block_words))
    joined = join_findings(docs, spans, "left").withColumn(
        "spans", F.expr(f"nvl(spans, {EMPTY_SPANS_SQL})")
    )
    return joined, F.arrow_udf(_remove_spans, "text string, n_words long")(
        "doc.text", "spans"
    )


def find_repeated_passages(
    docs: DataFrame, window: int = 50, block_words: int = 256
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_removed``, removed word ``spans`` and remaining ``text``.

    Duplicate windows are detected in the input text, not in the text that remains after removal.
    """
    joined, cleaned = _with_spans(docs.select("doc_id", "text"), window, block_words)
    return joined.select("doc_key.doc_id", "spans", cleaned.alias("rest")).selectExpr(
        "doc_id",
        "rest.n_words",
        "aggregate(spans, 0L, (n, span) -> n + span.end - span.start) AS n_removed",
        "spans",
        "rest.text",
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, block_words: int = 256
) -> DataFrame:
    """Remove the spans reported by :func:`find_repeated_passages` from each document, preserving all columns."""
    joined, cleaned = _with_spans(docs, window, block_words)
    return replace_text(joined, cleaned["text"])
