"""Tokenize documents into pieces of token ids using a pretrained tokenizer."""

import os
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithspark.llm.corpus import DOC_KEY_TYPE, select_keyed_texts, semi_join_docs
from kithspark.llm.words import (
    CASE_SENSITIVE_TABLE,
    TokenizedTexts,
    split_batches,
    concat_ranges,
)
from kithspark.plans.skew import skew_join

if TYPE_CHECKING:
    from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize
MAX_CACHED_WORDS = 1_500_000
WORDS_PER_CALL = 64
# A rare word used as a delimiter, so uncached words can be encoded in one call and their ids split afterwards.
MARKER_CHAR = "^"
# If encoding this text whole and word by word gives the same ids, the tokenizer is assumed to drop whitespace.
WHITESPACE_PROBE_TEXT = " It's  one\ttest,\r\n\n12 3 of\x0b'em\x0c. "
# If each of these encodes as its lowercase stem followed by its punctuation, the same is assumed to hold
# for any word of Latin letters with at most one trailing punctuation mark.
STEM_PROBE_WORDS = (
    "The",
    "NASA.",
    "end,",
    "Straße;",
    "iPhone:",
    "Déjà!",
    "ÉTÉ",
    "etc.",
    "why?",
)
TRAILING_PUNCTUATION = ".,;:!?"
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_STEM_AND_PUNCTUATION_PATTERN = f"^[{_LETTERS}]+[{TRAILING_PUNCTUATION}]?$"


def _ids(tokenizer: "Tokenizer", text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID_TYPE
    )


def _encode_words(tokenizer: "Tokenizer", words: pa.Array) -> pa.Array:
    marker_ids = _ids(tokenizer, MARKER_CHAR)
    word_list = np.array(words).tolist()
    encoded = []
    for offset in range(0, len(word_list), WORDS_PER_CALL):
        batch = word_list[offset : offset + WORDS_PER_CALL]
        ids = _ids(tokenizer, f" {MARKER_CHAR} ".join(batch))
        marker_offsets = (
            (np.flatnonzero(ids == marker_ids) * ID_BYTES).tolist()
            if len(marker_ids) == 1
            else []
        )
        if len(marker_offsets) == len(batch) - 1:
            data = ids.tobytes()
            encoded += [
                data[start + ID_BYTES : end]
                for start, end in pairwise([-ID_BYTES, *marker_offsets, len(data)])
            ]
        else:
            encoded += [_ids(tokenizer, word).tobytes() for word in batch]
    return pa.array(encoded, pa.binary())


def _split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    stems = pc.utf8_lower(pc.ascii_rtrim(words, TRAILING_PUNCTUATION))
    has_punctuation = pc.less(pc.binary_length(stems), pc.binary_length(words))
    return stems, pc.if_else(has_punctuation, pc.utf8_slice_codeunits(words, -1), None)


def _merge_by_mask(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Merge two arrays that were split by ``mask`` back into their original order."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


class WordCache:
    """A cache of token ids by word. Lookups binary-search sorted hashes, then compare words to rule out collisions."""

    def __init__(self):
        self._hashes = np.zeros(0, np.uint64)
        self._rows = np.zeros(0, np.int32)
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.binary())

    def __len__(self) -> int:
        return len(self._words)

    def get(self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Return the token ids of distinct words, calling ``compute`` on cache misses and caching the results."""
        hashes = TokenizedTexts(words, CASE_SENSITIVE_TABLE).hashes()
        order = np.argsort(hashes)
        rows = np.zeros(len(words), np.int32)
        is_cached = np.zeros(len(words), bool)
        if len(self):
            rows[order] = self._rows.take(
                np.searchsorted(self._hashes, hashes[order]), mode="clip"
            )
            is_cached = np.array(pc.equal(self._words.take(rows), words))
        cached_ids = self._ids.take(rows[is_cached])
        if is_cached.all():
            return cached_ids
        new_words = words.filter(~is_cached)
        new_ids = compute(new_words)
        self._add(hashes[~is_cached], new_words, new_ids)
        return _merge_by_mask(is_cached, cached_ids, new_ids)

    def _add(self, hashes: np.ndarray, words: pa.Array, ids: pa.Array) -> None:
        order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[order])
        self._rows = np.insert(self._rows, insert_positions, len(self) + order)
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays([self._ids, ids])


class Encoder:
    """Encodes texts as token ids serialized to bytes.

    If the tokenizer drops whitespace, each distinct word is encoded once and cached. If it is also
    case-insensitive and splits off punctuation, "Word", "word," and "word." share one cached stem.
    """

    def __init__(self, definition: str):
        # Imported lazily: only packing needs this package, so the other operators work without it.
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Stems need no normalization or further splitting, so they are passed directly to the model.
        self._for_stems = Tokenizer(self._tokenizer.model)
        self._for_stems.pre_tokenizer = Sequence(
            [WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self._cache = WordCache()
        per_word_ids = np.concatenate(
            [_ids(self._tokenizer, word) for word in WHITESPACE_PROBE_TEXT.split()]
        )
        self._by_word = np.array_equal(
            per_word_ids, _ids(self._tokenizer, WHITESPACE_PROBE_TEXT)
        )
        self._by_stem = self._by_word and self._stems_suffice()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text. A null text produces no ids."""
        if not self._by_word:
            return [
                _ids(self._tokenizer, text or "").tobytes()
                for text in texts.to_pylist()
            ]
        if len(self._cache) > MAX_CACHED_WORDS:
            self._cache = WordCache()
        words = TokenizedTexts(texts, CASE_SENSITIVE_TABLE)
        indices, distinct = words.encoded()
        has_stem = (
            np.array(pc.match_substring_regex(distinct, _STEM_AND_PUNCTUATION_PATTERN))
            & self._by_stem
        )
        whole_word_ids = self._cache.get(
            distinct.filter(~has_stem), partial(_encode_words, self._tokenizer)
        )
        ids = _merge_by_mask(
            has_stem,
            self._from_stems(distinct.filter(has_stem), self._cache),
            whole_word_ids,
        )
        return pc.binary_join(
            pa.LargeListArray.from_arrays(words.first, ids.take(indices)), b""
        ).to_pylist()

    def _from_stems(self, words: pa.Array, cache: WordCache) -> pa.Array:
        parts = pa.concat_arrays(_split_trailing_punctuation(words)).dictionary_encode()
        ids = cache.get(parts.dictionary, partial(_encode_words, self._for_stems))
        ids = ids.take(parts.indices).fill_null(b"")
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _stems_suffice(self) -> bool:
        """Check that stem encoding is correct for the probe words and no added token can occur in a stemmable word."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            re.fullmatch(f"[{_LETTERS}{TRAILING_PUNCTUATION}]+", token.content)
            for token in added_tokens
        ):
            return False
        probe = pa.array(STEM_PROBE_WORDS, pa.large_string())
        return self._from_stems(probe, WordCache()).equals(
            _encode_words(self._tokenizer, probe)
        )


def _get_worker_encoder(shared: Broadcast) -> Encoder:
    """Return this worker's encoder, stored on the broadcast value so its word cache is reused across tasks."""
    if "encoder" not in shared.value:
        shared.value["encoder"] = Encoder(shared.value["definition"])
    return shared.value["encoder"]


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    end_token = end_id.to_bytes(ID_BYTES, "little")
    piece_bytes = capacity * ID_BYTES
    for chunk in split_batches(batches):
        encoded = [
            ids + end_token for ids in _get_worker_encoder(shared).encode(chunk["text"])
        ]
        token_counts = np.array([len(ids) for ids in encoded]) // ID_BYTES
        piece_counts = -(-token_counts // capacity)
        rows = np.repeat(np.arange(len(chunk)), piece_counts)
        starts = concat_ranges(0, piece_counts) * capacity
        pieces = [
            ids[offset : offset + piece_bytes]
            for ids in encoded
            for offset in range(0, len(ids), piece_bytes)
        ]
        yield pa.record_batch(
            {
                "doc_key": chunk["doc_key"].take(rows),
                "start": starts,
                "length": np.minimum(token_counts[rows] - starts, capacity),
                "doc_tokens": token_counts[rows],
                "ids": pa.array(pieces, pa.binary()),
            }
        )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each row and append ``end_id``, splitting into pieces only when it exceeds ``capacity`` tokens.

    Columns: ``doc_id``, ``doc_key``, ``start`` (the piece's token offset in its row), ``length``, ``doc_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers). A null or empty text produces only ``end_id``.
    Duplicate rows and rows with a null id are processed like any other. The tokenizer's JSON file is read
    on the driver and broadcast to the executors.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, not {capacity}")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    pieces = select_keyed_texts(docs).mapInArrow(
        partial(
            _tokenize_batches,
            shared=tokenizer_broadcast,
            end_id=end_id,
            capacity=capacity,
        ),
        f"doc_key {DOC_KEY_TYPE}, start long, length long, doc_tokens long, ids binary",
    )
    return pieces.select("doc_key.doc_id", "*")


def with_token_ids(
    parts: DataFrame, docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Add an ``ids`` column to materialized rows of ``doc_key``, ``start`` and ``length``, each within one piece.

    Only the referenced documents are tokenized. This allows pieces to be packed by length alone, with
    token ids computed later for only the sequences that are needed.
    """
    pieces = tokenize_into_pieces(
        semi_join_docs(docs, parts.select("doc_key").distinct()),
        tokenizer_file,
        end_id,
        capacity,
    )
    join_key = F.expr(
        f"named_struct('doc', doc_key, 'number', start div {capacity}) AS _piece"
    )
    pieces = pieces.select(join_key, "ids").dropDuplicates(["_piece"])
    part_ids = F.expr(
        f"substring(ids, int(start % {capacity}) * {ID_BYTES} + 1, int(length) * {ID_BYTES})"
    )
    joined = skew_join(parts.drop("ids").select("*", join_key), pieces, "_piece")
    return joined.withColumn("ids", part_ids).drop("_piece")
