"""Exact deduplication by inserting full texts into radix tries.

Texts are range-partitioned by an adaptive-length prefix: a few bytes for most, and longer for texts whose
prefix is shared by a large fraction of the corpus. Identical texts have the same prefix, so they land in
the same trie and end at the same terminal node. No prefix can separate copies of a single text, so when
those alone would skew a partition, they are deduplicated map-side and only the first copy is shuffled.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithspark.llm.corpus import DOC_KEY_TYPE, doc_key, anti_join_docs
from kithspark.llm.storage import settle
from kithspark.plans.parallel import get_shuffle_partitions
from kithspark.plans.scratch import save_with_metrics

# Candidate prefix lengths. The last one exceeds the length of any text.
PREFIX_BYTES = (0, *(8 * 4**level for level in range(14)), 2**31 - 1)
# Partitions are ordered by this many leading bytes of the prefix, then by its hash, to keep range bounds small.
HEAD_BYTES = 32
# A trie is flushed once it reaches TRIE_BYTES. ROW_BYTES is the estimated per-row overhead, excluding the text.
TRIE_BYTES = 32 << 20
ROW_BYTES = 700
# Only the most skewed prefixes are extended. This bounds the query plan size without affecting results.
MAX_CROWDED_PREFIXES = 50_000

Key = tuple[int, int]
_KEY = pa.struct([("doc_id", pa.int64()), ("digest", pa.int64())])


class _Node:
    """A trie node representing the first ``depth`` bytes of ``text``. It is terminal if ``least_id`` is set."""

    __slots__ = ("text", "depth", "children", "least_id", "keys")

    def __init__(self, text: bytes, depth: int):
        self.text, self.depth = text, depth
        self.children: dict[int, _Node] = {}
        self.least_id: int | None = None
        self.keys: set[Key] = set()


def _first_mismatch(left: bytes, right: bytes, start: int, stop: int) -> int:
    """Return the first index in ``[start, stop)`` at which the texts differ, or ``stop`` if there is none."""
    step = 16
    while start < stop:
        end = min(start + step, stop)
        if diff_bits := int.from_bytes(left[start:end]) ^ int.from_bytes(
            right[start:end]
        ):
            return end - (diff_bits.bit_length() + 7) // 8
        start, step = end, 4 * step
    return stop


class RadixTrie:
    """A compressed trie that maps full texts to document keys, using at most two nodes per distinct text."""

    def __init__(self):
        self._root = _Node(b"", 0)
        self.n_bytes = 0

    def insert(self, text: bytes, key: Key) -> None:
        """Insert a document in time linear in the length of its text."""
        node = self._root
        while node.depth < len(text):
            byte = text[node.depth]
            child = node.children.get(byte)
            if child is None:
                child = _Node(text, len(text))
                self.n_bytes += len(text)
            else:
                common_length = _first_mismatch(
                    text, child.text, node.depth + 1, min(child.depth, len(text))
                )
                if common_length < child.depth:
                    grandchild = child
                    child = _Node(child.text, common_length)
                    child.children[grandchild.text[common_length]] = grandchild
            node.children[byte] = child
            node = child
        node.least_id = key[0] if node.least_id is None else min(node.least_id, key[0])
        node.keys.add(key)
        self.n_bytes += ROW_BYTES

    def traverse(self) -> Iterator[tuple[Key, bytes, bool]]:
        """Yield ``(key, text, is_duplicate)`` for each key. A key is a duplicate if a smaller id has the same text."""
        stack = [self._root]
        while stack:
            node = stack.pop()
            stack.extend(node.children.values())
            if node.keys:
                text = node.text[: node.depth]
                yield from ((key, text, key[0] > node.least_id) for key in node.keys)


def _build_tries(batches: Iterable[pa.RecordBatch]) -> Iterator[RadixTrie]:
    """Insert all rows into tries, starting a new trie when one is full but never within a non-null ``cell``."""
    trie, previous_cell = RadixTrie(), None
    for batch in batches:
        keys = zip(*(field.to_pylist() for field in batch["doc_key"].flatten()))
        for key, text, cell in zip(
            keys, batch["text"].to_pylist(), batch["cell"].to_pylist()
        ):
            if trie.n_bytes >= TRIE_BYTES and (cell is None or cell != previous_cell):
                yield trie
                trie = RadixTrie()
            trie.insert(text, key)
            previous_cell = cell
    yield trie


def _emit_duplicate_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for trie in _build_tries(batches):
        duplicate_keys = [
            key for key, _, is_duplicate in trie.traverse() if is_duplicate
        ]
        yield pa.record_batch({"doc_key": pa.array(duplicate_keys, _KEY)})


def _deduplicate_locally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit every key, with a null text if it is already known to duplicate a document with a smaller id."""
    for trie in _build_tries(batches):
        rows = [
            {"doc_key": key, "text": None if is_duplicate else text}
            for key, text, is_duplicate in trie.traverse()
        ]
        yield pa.RecordBatch.from_pylist(
            rows, pa.schema({"doc_key": _KEY, "text": pa.binary()})
        )


def _prefix_hash_sql(length: str | int) -> str:
    return f"xxhash64({length}, substring(text, 1, {length}))"


def _adaptive_prefixes(texts: DataFrame) -> tuple[Column, int]:
    """Return a column with each text's shortest non-skewed prefix length (null if none), and the partition count."""
    n_levels_sql = " + ".join(
        f"int(octet_length(text) >= {length})" for length in PREFIX_BYTES
    )
    prefix_loads = (
        texts.selectExpr(
            "text",
            f"explode(slice(array{PREFIX_BYTES}, 1, 1 + {n_levels_sql})) AS length",
        )
        .groupBy("length", F.expr(f"{_prefix_hash_sql('length')} AS digest"))
        .agg(
            F.expr(f"sum(octet_length(text) + {ROW_BYTES}L) AS load"),
            F.count("*").alias("n_rows"),
        )
    )
    prefix_loads, metrics = save_with_metrics(
        settle, prefix_loads.filter("n_rows > 1"), total=F.expr("nvl(max(load), 0)")
    )
    n_partitions = max(
        get_shuffle_partitions(texts.sparkSession), metrics["total"] // (4 * TRIE_BYTES)
    )
    skewed_prefixes = prefix_loads.filter(
        F.col("load") > min(TRIE_BYTES, metrics["total"] // (4 * n_partitions))
    )
    skewed_prefixes = skewed_prefixes.orderBy(F.desc("load")).take(MAX_CROWDED_PREFIXES)
    cases = []
    for previous_length, length in pairwise(PREFIX_BYTES):
        digests = ", ".join(
            f"{row.digest}L" for row in skewed_prefixes if row.length == length
        )
        cases.append(f"WHEN octet_length(text) < {previous_length} THEN NULL")
        if not digests:
            cases.append(f"ELSE {length}")
            break
        cases.append(
            f"WHEN {_prefix_hash_sql(length)} NOT IN ({digests}) THEN {length}"
        )
    return F.expr(f"CASE {' '.join(cases)} END"), n_partitions


def partition_by_prefix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the candidate documents, partitioned and sorted by prefix, and the keys of duplicates found map-side."""
    texts = docs.filter("doc_id IS NOT NULL").select(
        doc_key(), F.expr("binary(nvl(text, '')) AS text")
    )
    prefix_length, n_partitions = _adaptive_prefixes(texts)
    texts = texts.withColumn("length", prefix_length)
    skewed_texts = texts.filter("length IS NULL").withColumnRenamed("length", "cell")
    skewed_texts = settle(
        skewed_texts.mapInArrow(
            _deduplicate_locally, f"doc_key {DOC_KEY_TYPE}, text binary"
        )
    )
    first_copies = skewed_texts.filter("text IS NOT NULL").withColumn(
        "length", F.lit(PREFIX_BYTES[-1])
    )
    candidates = (
        texts.filter("length IS NOT NULL")
        .union(first_copies)
        .withColumn("head", F.expr(f"substring(text, 1, least(length, {HEAD_BYTES}))"))
        .selectExpr("doc_key", "text", "head", f"{_prefix_hash_sql('length')} AS cell")
        .repartitionByRange(n_partitions, "head", "cell")
        .sortWithinPartitions("head", "cell")
    )
    return candidates.drop("head"), skewed_texts.filter("text IS NULL").select(
        "doc_key"
    )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the distinct ``doc_key`` of each document whose full text also appears under a smaller ``doc_id``.

    Texts are compared byte for byte regardless of length, and null is treated as empty. Rows that tie for
    the smallest id, such as repeated rows, all count as the first occurrence. Rows with a null id are ignored.
    """
    candidates, known_keys = partition_by_prefix(docs)
    return settle(
        candidates.mapInArrow(_emit_duplicate_keys, f"doc_key {DOC_KEY_TYPE}")
        .union(known_keys)
        .distinct()
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Drop the documents reported by :func:`find_exact_duplicates`, preserving all columns."""
    return anti_join_docs(docs, find_exact_duplicates(docs))
