"""Full-text search over posts, returning the most recent matches first.

A search *term* is either a word prefix or, if it ends in a space, an exact word. A word therefore matches
a term if and only if the word plus a trailing space starts with the term. Inputs with the same terms are
deduplicated into one *query* (the ``question`` column).

The index is range-partitioned by post time into *shards*. Queries are replicated to the shards, where their
terms' posting lists are intersected, so a post that does not match a query is never shuffled for that query.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithspark.functions import text
from kithspark.plans.ordering import top_per_key
from kithspark.plans.parallel import scale_tasks_for_rows
from kithspark.plans.scratch import materialize, save_with_metrics
from kithspark.plans.shipping import register_pickle_by_value
from kithspark.plans.skew import skew_join
from kithspark.sources.documents import extract_post_texts

register_pickle_by_value(__name__)

TOP = 10
# Initial scan depth in the posting list of a query's rarest term, and its growth factor per iteration.
FIRST_DEPTH = 64
DEEPENING = 16
# Task sizing: the maximum number of queries per task and the approximate number of index rows per shard.
QUESTIONS_PER_TASK = 400_000
WORDS_PER_SHARD = 3_000_000
# Batch size: the number of (query, post) candidate pairs a task holds in memory at a time.
PAIRS_AT_ONCE = 1_000_000

_POST = ["pid", "uid", "posted"]


def build_inverted_index(posts: DataFrame) -> DataFrame:
    """Return one row per distinct ``word`` in each post, with the post's ``pid``, ``uid`` and ``posted``."""
    words = F.array_distinct(
        F.flatten(F.transform(text.lines(F.col("content")), text.words))
    )
    return extract_post_texts(posts, "uid", "posted").select(
        F.explode(words).alias("word"), *_POST
    )


def _parse_queries(inputs: DataFrame) -> DataFrame:
    exact = "i < size(words) - 1 OR endswith(typed_text, ' ')"
    terms = f"sort_array(array_distinct(transform(words, (word, i) -> concat(word, if({exact}, ' ', '')))))"
    tokenized = inputs.withColumn("words", text.words(F.col("typed_text")))
    return materialize(tokenized.selectExpr("input_id", f"{terms} AS question"))


def _dictionary_encode(
    lists: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten string lists and return each string's row index and code, plus the sorted dictionary."""
    encoded = pc.list_flatten(lists).combine_chunks().dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    rows = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    dictionary = encoded.dictionary.take(order).to_numpy(zero_copy_only=False)
    return rows, np.argsort(order)[encoded.indices.to_numpy()], dictionary


def _iter_matches(questions: pa.Table, words: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Yield batches of (query, post) row indices for the first ``lacking`` matches of each query."""
    post_rows, word_ids, vocabulary = _dictionary_encode(words)
    query_rows, terms, term_texts = _dictionary_encode(questions["question"])
    # The words matching a term form a contiguous range in the sorted vocabulary.
    low, high = np.searchsorted(
        vocabulary + " ", [term_texts, term_texts + "\U0010ffff"]
    )
    by_post = np.append(
        np.sort(post_rows * len(vocabulary) + word_ids), len(words) * len(vocabulary)
    )
    by_word = (np.sort(word_ids * len(words) + post_rows) % len(words)).astype(np.int32)
    starts, ends = np.append(0, np.cumsum(np.bincount(word_ids)))[[low, high]]

    terms = terms[np.lexsort(((ends - starts)[terms], query_rows))]
    n_terms = np.bincount(query_rows)
    rarest = np.cumsum(n_terms) - n_terms
    lead_terms, lead_idx = np.unique(terms[rarest], return_inverse=True)
    lists = [by_word[starts[term] : ends[term]] for term in lead_terms]
    lists = [
        np.unique(ids) if multiword else ids
        for ids, multiword in zip(lists, (high - low)[lead_terms] > 1)
    ]
    lengths = np.array([len(ids) for ids in lists])
    postings = np.concatenate(lists)
    offsets = (np.cumsum(lengths) - lengths)[lead_idx]
    lengths = lengths[lead_idx]

    needed = questions["lacking"].to_numpy().copy()
    scanned = 0
    depth = FIRST_DEPTH
    while len(pending := np.flatnonzero((needed > 0) & (lengths > scanned))):
        counts = np.minimum(lengths, depth) - scanned
        for batch in np.array_split(
            pending, counts[pending].sum() // PAIRS_AT_ONCE + 1
        ):
            query = np.repeat(batch, counts[batch])
            shifts = (
                offsets[batch] + scanned - (np.cumsum(counts[batch]) - counts[batch])
            )
            post = postings[
                np.arange(len(query)) + np.repeat(shifts, counts[batch])
            ].astype(int)
            n_checked = 1
            while len(query):
                done = n_terms[query] == n_checked
                hits = np.stack([query[done], post[done]])
                hits = hits[
                    :,
                    np.arange(done.sum()) - hits[0].searchsorted(hits[0])
                    < needed[hits[0]],
                ]
                np.subtract.at(needed, hits[0], 1)
                yield hits
                query, post = query[~done], post[~done]
                term, base = terms[rarest[query] + n_checked], post * len(vocabulary)
                has_term = (
                    by_post[by_post.searchsorted(base + low[term])] < base + high[term]
                )
                query = query[has_term]
                post = post[has_term]
                n_checked = n_checked + 1
        scanned, depth = depth, depth * DEEPENING


def _search_shard(questions: pa.Table, posts: pa.Table) -> pa.Table:
    """Return the latest matching posts in one shard for each query, keyed by the query ID ``number``."""
    posts = posts.sort_by([("posted", "descending"), ("pid", "ascending")])
    pairs = [np.zeros((2, 0), int)]
    if len(questions) and len(posts):
        pairs += _iter_matches(questions, posts["words"])
    query_rows, post_rows = np.concatenate(pairs, axis=1)
    return (
        posts.select(_POST)
        .take(post_rows)
        .append_column("number", questions["number"].take(query_rows))
    )


def _search_shards(
    pending: DataFrame, n_pending: int, posts: DataFrame, shards: range
) -> DataFrame:
    """Run every pending query against each of the given shards."""
    cores = pending.sparkSession.sparkContext.defaultParallelism
    group_keys = ["shard", "part"]
    min_parts = min(cores // len(shards), 20 * n_pending // QUESTIONS_PER_TASK)
    n_parts = max(n_pending // QUESTIONS_PER_TASK + 1, min_parts)
    shard_expr = f"explode(sequence({shards[0]}, {shards[-1]})) AS shard"
    query_df = pending.selectExpr(
        "*", shard_expr, f"pmod(hash(number), {n_parts}) AS part"
    )
    post_df = posts.filter(F.col("shard").between(shards[0], shards[-1]))
    post_df = post_df.selectExpr("*", f"explode(sequence(0, {n_parts - 1})) AS part")
    # Use more partitions than (shard, part) groups so that two groups rarely hash to the same task.
    n_partitions = 4 * n_parts * len(shards)
    query_df, post_df = (
        df.repartition(n_partitions, *group_keys).groupBy(group_keys)
        for df in (query_df, post_df)
    )
    schema = posts.selectExpr(*_POST, "0L AS number").schema.toNullable()
    return query_df.cogroup(post_df).applyInArrow(_search_shard, schema)


def search_posts(inputs: DataFrame, index: DataFrame, top: int = TOP) -> DataFrame:
    """Return the latest posts containing all words of each ``input_id``: ``pos``, ``pid``, ``uid``, ``posted``.

    The last word is matched as a prefix unless a space follows it. Each query scans the posting list of its
    rarest term, newest first, and stops early once it has ``top`` matches. Common words therefore need only
    a few posts scanned, while a query with too few matches continues through the end of the oldest shard.
    """
    parsed = _parse_queries(inputs)
    n_words = index.count()
    n_shards = n_words // WORDS_PER_SHARD + 1
    queries = parsed.filter("size(question) > 0").select("question").distinct()
    queries = queries.selectExpr(
        "*", "monotonically_increasing_id() AS number", f"{top}L AS lacking"
    )
    with scale_tasks_for_rows(index.sparkSession, n_words):
        queries, metrics = save_with_metrics(materialize, queries, n=F.count("*"))
        posts = (
            index.filter("pid IS NOT NULL")
            .groupBy(_POST)
            .agg(F.collect_set("word").alias("words"))
        )
        order = [F.desc("posted"), "pid"]
        posts = materialize(posts).repartitionByRange(n_shards, *order)
        posts = materialize(posts.withColumn("shard", F.spark_partition_id()))

        results, pending, shards = [], queries, range(1)
        while True:
            results.append(
                materialize(_search_shards(pending, metrics["n"], posts, shards))
            )
            shards = range(shards.stop, min(4 * shards.stop, n_shards))
            if not shards:
                break
            pending = pending.join(
                results[-1].groupBy("number").count(), "number", "left"
            )
            pending = pending.selectExpr(
                "question", "number", "lacking - nvl(count, 0) AS lacking"
            )
            pending, metrics = save_with_metrics(
                materialize, pending.filter("lacking > 0"), n=F.count("*")
            )
            if not metrics["n"]:
                break
        top_posts = materialize(
            top_per_key(reduce(DataFrame.union, results), "number", order, top)
        )
    parsed = skew_join(parsed, queries, "question").select("input_id", "number")
    return skew_join(parsed, top_posts, "number").select("input_id", "pos", *_POST)
