"""Word completions from a compressed trie (radix tree) of the vocabulary.

Enumerating every prefix of a word takes space quadratic in its length, although most of those prefixes have
the same completions. In a compressed trie they share a node, and there are at most two nodes per word.
The trie is built in one pass over sorted input, using the longest common prefix of adjacent entries.

A word is not a completion of itself, so the trie is keyed on *stems*: words without their last character.
"""

from collections.abc import Iterable, Iterator
from itertools import chain
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithspark.operators.text.suggestions import (
    DEFAULT_TOP_K,
    get_vocabulary,
    top_by_frequency,
)
from kithspark.plans.scratch import materialize
from kithspark.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_TRIE_NODE_SCHEMA = "text string, shortest int, suggestion array<string>, n array<long>, is_open boolean"

# (negated count, word), so that an ascending sort puts the most frequent word first.
Completion = tuple[int, str]


def walk_trie(
    word_counts: Iterable[tuple[str, int]], top: int
) -> Iterator[tuple[str, int, list[Completion]]]:
    """Yield each trie node's text, shortest prefix length and top completions.

    ``word_counts`` must be sorted by stem. Only the path to the current stem is kept in memory.
    """
    stack: list[tuple[int, list[Completion]]] = [(0, [])]
    prev_stem = ""
    for word, count in chain(word_counts, [("", 0)]):
        stem = word[:-1]
        common_length = len(commonprefix([prev_stem, stem]))
        while stack[-1][0] > common_length:
            depth, candidates = stack.pop()
            if stack[-1][0] < common_length:
                stack.append((common_length, []))
            top_completions = sorted(candidates)[:top]
            yield prev_stem[:depth], stack[-1][0] + 1, top_completions
            stack[-1][1].extend(top_completions)
        if len(stem) > common_length:
            stack.append((len(stem), []))
        stack[-1][1].append((-count, word))
        prev_stem = stem


def build_trie_nodes(counts: DataFrame, top: int = DEFAULT_TOP_K) -> DataFrame:
    """Build trie nodes with their top completions in the ``suggestion`` and ``n`` arrays.

    A node covers the prefixes of its ``text`` that have at least ``shortest`` characters.

    Stems are range-partitioned and each batch builds its own trie, so a common first letter causes no skew.
    Nodes on the path to a batch's first or last stem are flagged ``is_open``, because their subtrees may
    extend into other batches.
    """
    if top < 1:
        raise ValueError(f"top must be at least 1, not {top}")

    def build_node_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            words = batch["suggestion"].to_pylist()
            texts, min_lengths, top_completions = zip(
                *walk_trie(zip(words, batch["n"].to_pylist()), top)
            )
            first_stem, last_stem = words[0][:-1], words[-1][:-1]
            yield pa.record_batch(
                {
                    "text": texts,
                    "shortest": pa.array(min_lengths, pa.int32()),
                    "suggestion": [
                        [word for _, word in completions]
                        for completions in top_completions
                    ],
                    "n": [
                        [-neg_count for neg_count, _ in completions]
                        for completions in top_completions
                    ],
                    "is_open": [
                        first_stem.startswith(text) or last_stem.startswith(text)
                        for text in texts
                    ],
                }
            )

    return (
        get_vocabulary(counts)
        .filter("length(suggestion) > 1")
        .withColumn("stem", F.expr("left(suggestion, length(suggestion) - 1)"))
        .orderBy("stem")
        .mapInArrow(build_node_batches, _TRIE_NODE_SCHEMA)
    )


def trie_completions(counts: DataFrame, top: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the most frequent completions of each prefix: ``prefix``, ``pos``, ``suggestion``, ``n``.

    Nodes are exploded into prefixes last, and only rows from the few ``is_open`` nodes are shuffled again.
    """
    completions = (
        materialize(build_trie_nodes(counts, top))
        .withColumn("size", F.expr("explode(sequence(shortest, length(text)))"))
        .selectExpr(
            "is_open",
            "left(text, size) AS prefix",
            "posexplode(arrays_zip(suggestion, n))",
        )
        .selectExpr("is_open", "prefix", "bigint(pos + 1) AS pos", "col.*")
    )
    merged = top_by_frequency(completions.filter("is_open").drop("pos"), "prefix", top)
    return completions.filter("NOT is_open").unionByName(merged).drop("is_open")
