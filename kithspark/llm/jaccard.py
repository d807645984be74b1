"""Exact Jaccard similarity self-join on word n-grams (shingles), using vertical partitioning.

The global shingle order is split into fragments, which splits each shingle set into segments. A pair's
overlap is computed per fragment and summed. Four steps prune the candidate pairs without losing a match:

1. Deduplication: documents with identical sets are processed as a single set.
2. Exclusive shingles: a set with too many shingles that occur in no other set cannot match. Counting
   these in the leading range of the order eliminates most of a corpus.
3. Prefix, size and signature filters: matching sets must share one of their rarest shingles and have
   compatible sizes and signatures.
4. Pivots: when clustering, each set is first compared with one pivot per prefix shingle, then with
   resampled pivots as long as clusters keep merging and many pairs remain. Only sets still in different
   components are then paired, so a group of near-duplicates costs a few comparisons per member.

The cost remains quadratic for a large group of sets whose similarities all fall just below the threshold.
Those comparisons are distributed over a grid, and the signature filter rejects most of them.

Text is tokenized on ASCII whitespace, with only A to Z lowercased. A text shorter than one n-gram has its
full word sequence as its only shingle. Null or blank text has an empty set and matches nothing; long text
is not truncated. The threshold is inclusive. Duplicate rows are each assigned their cluster, empty input
gives an empty result, and extra columns are ignored. Shingles and sets are compared by 64-bit hashes.
"""

from fractions import Fraction
from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithspark.llm import shingles
from kithspark.llm.components import components
from kithspark.llm.corpus import DOC_KEY_TYPE, select_keyed_texts, semi_join_docs
from kithspark.llm.exchange import Exchange, shard_count
from kithspark.llm.storage import settle
from kithspark.plans.parallel import get_shuffle_partitions
from kithspark.plans.scratch import save_with_metrics
from kithspark.plans.skew import fan_out_join, skew_join

# Size of the leading range, as a multiple of the largest fraction of exclusive shingles in a matching set.
LEADING_MARGIN = 2.25
# Stop pivoting and compare all remaining candidates once there are at most this many pairs per posting.
PAIRS_PER_HOLDER = 8


class _UnresolvedCandidates(NamedTuple):
    """Postings that may still match across components, their count, and an upper bound on their pairs."""

    holders: DataFrame
    n_holders: int
    n_pairs: int


class JaccardJoin:
    """Matches documents whose sets of ``length``-word shingles have Jaccard similarity >= ``threshold``."""

    def __init__(
        self,
        docs: DataFrame,
        length: int = 5,
        threshold: float = 0.8,
        n_fragments: int = 8,
    ):
        if length < 1 or n_fragments < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "length and n_fragments must be positive, and threshold in (0, 1]"
            )
        self._length = length
        self._n_fragments = n_fragments
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        # Sets match if overlap * _whole >= _part * (sum of their sizes); integer arithmetic keeps this exact.
        self._part, self._whole = self._threshold.numerator, sum(
            self._threshold.as_integer_ratio()
        )
        self._partitions = get_shuffle_partitions(docs.sparkSession)

        describe_fn = partial(shingles.describe_sets, length=length)
        members_df = select_keyed_texts(docs).mapInArrow(
            describe_fn, f"doc_key {DOC_KEY_TYPE}, set_key long, size long"
        )
        self._members, n_shingles = _materialize_and_sum(members_df, "size")
        self._sets, n_shingles = _materialize_and_sum(
            self._cut(docs, self._linkable(docs, n_shingles)), "size"
        )
        self._holders = self._rare_holders(n_shingles)

    def classes(self) -> DataFrame:
        """Return ``doc_key``, ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

        ``component_id`` is the minimum ID in the row's connected component. Rows with a null ID are matched
        normally; their ``component_id`` is null only if every ID in the cluster is null.
        """
        return self._classified().drop("class")

    def representatives(self) -> DataFrame:
        """Return the ``doc_key`` with the minimum ID in each cluster and its occurrence count, ``n_rows``."""
        keys_df = (
            self._classified()
            .filter("doc_id <=> component_id")
            .groupBy("class", "doc_key")
            .count()
        )
        return (
            keys_df.groupBy("class")
            .agg(F.expr("min(struct(doc_key, count AS n_rows)) AS k"))
            .select("k.*")
        )

    def links(self) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct sets, and the mapping from documents to sets.

        A set is identified by the minimum ID of its documents. The pairs have ``left_id``, ``right_id``
        and ``similarity``; the mapping has ``doc_id`` and ``set_id`` and excludes empty sets.
        """
        members_df = self._members.filter("size > 0").select(
            "set_key", "doc_key.doc_id"
        )
        set_ids_df = members_df.groupBy("set_key").agg(F.min("doc_id").alias("set_id"))
        candidates = self._contested(
            self._sets.selectExpr("set_key", "set_key AS component")
        )
        edges_df = self._verified(self._pairs_across(candidates))
        for side in "ab":
            edges_df = skew_join(edges_df, set_ids_df.toDF(side, f"{side}_id"), side)
        id_exprs = "least(a_id, b_id) AS left_id", "greatest(a_id, b_id) AS right_id"
        return edges_df.selectExpr(*id_exprs, "similarity"), skew_join(
            members_df, set_ids_df, "set_key"
        ).drop("set_key")

    def _linked(self) -> DataFrame:
        edges_df, n_edges = _materialize_and_sum(
            self._verified(self._pivot_pairs()), "1"
        )
        components_df = components(edges_df, n_edges)
        unresolved = self._contested(components_df)
        n_new_edges = None
        for seed in count():
            is_last_round = (
                n_new_edges == 0
                or unresolved.n_pairs <= PAIRS_PER_HOLDER * unresolved.n_holders
            )
            pairs_df = (
                self._pairs_across(unresolved)
                if is_last_round
                else self._fresh_pivot_pairs(unresolved.holders, seed)
            )
            new_edges_df, n_new_edges = _materialize_and_sum(
                self._verified(pairs_df), "1"
            )
            if n_new_edges:
                edges_df = edges_df.union(new_edges_df)
                n_edges = n_edges + n_new_edges
                components_df = components(edges_df, n_edges)
            if is_last_round:
                return components_df
            unresolved = self._contested(components_df) if n_new_edges else unresolved

    def _classified(self) -> DataFrame:
        clustered_df = skew_join(
            self._members, self._linked(), "set_key", "left"
        ).selectExpr(
            "doc_key",
            "doc_key.doc_id",
            "size AS n_shingles",
            "if(size = 0, xxhash64(doc_key), nvl(component, set_key)) AS class",
        )
        return skew_join(
            clustered_df,
            clustered_df.groupBy("class").agg(F.min("doc_id").alias("component_id")),
            "class",
        )

    def _linkable(self, docs: DataFrame, n_shingles: int) -> DataFrame:
        """Return one ``doc_key`` per set that shares enough shingles with other sets to possibly match."""
        leading_fraction = min(1.0, LEADING_MARGIN * (1 - self._threshold))
        n_shards = shard_count(leading_fraction * n_shingles, self._partitions)
        posting_exchange = Exchange(n_shards, "holder")
        count_exchange = Exchange(n_shards, "n_private")
        scatter_fn = partial(
            shingles.scatter_leading,
            length=self._length,
            share=leading_fraction,
            held=posting_exchange,
        )
        partial_counts_df = posting_exchange.deliver(
            docs.select("text").mapInArrow(scatter_fn, posting_exchange.schema)
        ).applyInArrow(
            lambda shard: shingles.count_exclusive_shingles(
                shard, posting_exchange, count_exchange
            ),
            count_exchange.schema,
        )
        exclusive_counts_df = count_exchange.deliver(partial_counts_df).applyInArrow(
            lambda shard: shingles.sum_exclusive_shingles(shard, count_exchange),
            "set_key long, n_private long",
        )
        sets_df = self._members.filter("size > 0").unionByName(
            exclusive_counts_df, allowMissingColumns=True
        )
        sets_df = sets_df.groupBy("set_key").agg(
            *(F.min(c).alias(c) for c in ("doc_key", "size", "n_private"))
        )
        # Upper bound on similarity: the best possible match consists of exactly the set's shared shingles.
        can_match = f"(size - nvl(n_private, 0)) * {self._threshold.denominator} >= size * {self._part}"
        return sets_df.filter(can_match).select("doc_key")

    def _cut(self, docs: DataFrame, keys_df: DataFrame) -> DataFrame:
        texts_df = (
            semi_join_docs(docs.select("doc_id", "text"), keys_df)
            .select("text")
            .distinct()
        )
        segment_fn = partial(
            shingles.cut_sets, length=self._length, n_fragments=self._n_fragments
        )
        schema = "set_key long, size long, segments array<array<long>>, signature array<long>"
        return texts_df.mapInArrow(segment_fn, schema)

    def _rare_holders(self, n_shingles: int) -> DataFrame:
        """Return postings for each set's rarest shared shingles: ``shingle``, ``set_key``, ``size``, ``reach``.

        Frequency lookups are batched, so even the most common shingle is requested only once per batch.
        """
        n_shards = shard_count(n_shingles, self._partitions)
        threshold = self._threshold
        request_exchange = Exchange(n_shards, "n_sets", "batch")
        response_exchange = Exchange(n_shards, "n_sets")
        batches_df = self._sets.selectExpr(
            "* EXCEPT (signature)", f"int(pmod(set_key, {n_shards})) AS batch"
        )
        requests_df = batches_df.groupBy("batch").applyInArrow(
            lambda sets: shingles.emit_frequency_requests(sets, request_exchange),
            request_exchange.schema,
        )
        responses_df = request_exchange.deliver(requests_df).applyInArrow(
            lambda shard: shingles.emit_frequency_responses(
                shard, request_exchange, response_exchange
            ),
            response_exchange.schema,
        )
        postings_df = (
            batches_df.groupBy("batch")
            .cogroup(response_exchange.deliver(responses_df))
            .applyInArrow(
                lambda sets, counts: shingles.select_prefix_shingles(
                    sets, counts, response_exchange, threshold
                ),
                "shingle long, set_key long, size long, reach long",
            )
        )
        return settle(postings_df)

    def _pivot_pairs(self) -> DataFrame:
        """Pair each set with the pivot of each prefix shingle: the set with the largest ``reach - size``."""
        pivot = F.expr(f"{_pivot_value_sql('struct(set_key, size, reach)')} AS pivot")
        pairs_df = skew_join(
            self._holders, self._holders.groupBy("shingle").agg(pivot), "shingle"
        )
        return _distinct_pairs(
            pairs_df.filter("size <= pivot.reach AND pivot.size <= reach"),
            "pivot.set_key",
        )

    def _contested(self, components_df: DataFrame) -> _UnresolvedCandidates:
        """Return the postings of prefix shingles that occur in more than one component.

        ``is_outsider`` flags sets outside the component of the shingle's pivot. It is true for at least
        one side of every cross-component pair.
        """
        sets_df = self._sets.select("set_key").join(components_df, "set_key", "left")
        sets_df = sets_df.selectExpr("set_key", "nvl(component, set_key) AS component")
        postings_df = skew_join(self._holders, sets_df, "set_key")
        shingle_stats_df = postings_df.groupBy("shingle").agg(
            F.expr(f"{_pivot_value_sql('component')} AS of_pivot"),
            F.expr("min(component) != max(component) AS is_contested"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("greatest_reach"),
            F.count("*").alias("n_holders"),
        )
        postings_df = (
            skew_join(postings_df, shingle_stats_df.filter("is_contested"), "shingle")
            .filter("size <= greatest_reach AND least_size <= reach")
            .selectExpr(
                *postings_df.columns,
                "component != of_pivot AS is_outsider",
                "n_holders",
            )
        )
        postings_df = skew_join(
            postings_df, self._sets.select("set_key", "signature"), "set_key"
        )
        n_pairs = F.expr("nvl(sum(if(is_outsider, double(n_holders), 0)), 0)")
        postings_df, metrics = save_with_metrics(
            settle, postings_df, n_holders=F.count("*"), n_pairs=n_pairs
        )
        return _UnresolvedCandidates(
            postings_df.drop("n_holders"), metrics["n_holders"], int(metrics["n_pairs"])
        )

    def _fresh_pivot_pairs(self, postings_df: DataFrame, seed: int) -> DataFrame:
        """Pair each posting with a pivot from the same shingle, resampled for each shingle and seed."""
        sampled_pivot = F.min_by(
            F.struct(*postings_df.columns),
            F.xxhash64(F.lit(seed), "shingle", "set_key"),
        )
        pivots_df = postings_df.groupBy("shingle").agg(sampled_pivot.alias("other"))
        return self._plausible(skew_join(postings_df, pivots_df, "shingle"))

    def _pairs_across(self, unresolved: _UnresolvedCandidates) -> DataFrame:
        """Return all candidate pairs whose sets are still in different components."""
        outsiders_df = unresolved.holders.filter("is_outsider").selectExpr(
            "shingle", "struct(*) AS other"
        )
        pairs_df = fan_out_join(
            outsiders_df, unresolved.holders, "shingle", unresolved.n_pairs
        )
        return self._plausible(
            pairs_df.filter("NOT is_outsider OR set_key < other.set_key")
        )

    def _plausible(self, pairs_df: DataFrame) -> DataFrame:
        """Return the distinct cross-component (posting, ``other``) pairs that pass size and signature filters."""
        hamming_distance_sql = " + ".join(
            f"bit_count(signature[{i}] ^ other.signature[{i}])"
            for i in range(shingles.SIGNATURE_WORDS)
        )
        slack = self._whole - 2 * self._part
        pairs_df = pairs_df.filter(
            "component != other.component AND size <= other.reach AND other.size <= reach "
            f"AND bigint({hamming_distance_sql}) * {self._whole} <= (size + other.size) * {slack}"
        )
        return _distinct_pairs(pairs_df, "other.set_key")

    def _verified(self, pairs_df: DataFrame) -> DataFrame:
        """Return the pairs (``a``, ``b``) that meet the threshold, summing their overlap across fragments."""
        segments_df = self._sets.selectExpr("set_key", "posexplode(segments)")
        pair_fragments_df = pairs_df.withColumn(
            "fragment", F.expr(f"explode(sequence(0, {self._n_fragments - 1}))")
        )
        for side in "ab":
            pair_fragments_df = skew_join(
                pair_fragments_df,
                segments_df.toDF(side, "fragment", f"{side}_segment"),
                [side, "fragment"],
            )
        return (
            pair_fragments_df.groupBy("a", "b")
            .agg(
                F.expr("sum(size(array_intersect(a_segment, b_segment))) AS overlap"),
                F.expr("sum(size(a_segment) + size(b_segment)) AS sizes"),
            )
            .filter(f"overlap * {self._whole} >= sizes * {self._part}")
            .selectExpr("a", "b", "overlap / (sizes - overlap) AS similarity")
        )


def _pivot_value_sql(value: str) -> str:
    return f"max_by({value}, struct(reach - size, set_key))"


def _distinct_pairs(df: DataFrame, other_key_col: str) -> DataFrame:
    pairs_df = df.selectExpr(
        f"least(set_key, {other_key_col}) AS a",
        f"greatest(set_key, {other_key_col}) AS b",
    )
    return pairs_df.filter("a != b").distinct()


def _materialize_and_sum(df: DataFrame, value_sql: str) -> tuple[DataFrame, int]:
    df, metrics = save_with_metrics(
        settle, df, total=F.expr(f"nvl(sum({value_sql}), 0)")
    )
    return df, metrics["total"]


def drop_near_duplicates(
    docs: DataFrame, length: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum ID from each cluster of near-duplicate documents.

    Null or blank texts match nothing and are kept, but duplicate rows are still reduced to one.
    """
    keys_df = JaccardJoin(docs, length, threshold).representatives()
    keys_df, n_duplicates = _materialize_and_sum(keys_df, "n_rows - 1")
    unique_df = semi_join_docs(docs, keys_df.filter("n_rows = 1"))
    if not n_duplicates:
        return unique_df
    return unique_df.union(
        semi_join_docs(docs, keys_df.filter("n_rows > 1")).dropDuplicates(
            ["doc_id", "text"]
        )
    )
