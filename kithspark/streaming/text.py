"""Streaming jobs that maintain phrase counts and word completions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithspark.operators.text.phrases import (
    explode_lines,
    in_portions,
    ngrams,
    word_counts,
)
from kithspark.operators.text.suggestions import (
    DEFAULT_TOP_K,
    top_by_frequency,
    explode_prefixes,
)
from kithspark.plans.scratch import materialize
from kithspark.sources.documents import extract_post_texts
from kithspark.streaming.job import StreamJob


class PhraseCounts(StreamJob):
    """Maintain each phrase's count and first and last arrival times from a stream of corpus lines.

    The result table is the only state. Most phrases occur once, so a streaming aggregation would duplicate
    the table in Spark's state store, written one key at a time.
    """

    source = "corpus_lines"
    schema = (
        "phrase string, n bigint, first_seen timestamp_ntz, last_seen timestamp_ntz"
    )
    key = ("phrase",)

    def apply(self, batch: DataFrame, label: str) -> None:
        with in_portions(batch.select("line", "arrived_at")) as lines:
            increments = (
                ngrams(lines, keep=["arrived_at"])
                .groupBy("phrase")
                .agg(
                    F.count("*").alias("n"),
                    F.min("arrived_at").alias("first_seen"),
                    F.max("arrived_at").alias("last_seen"),
                )
            )
            self.result.accumulate(
                increments,
                label,
                first_seen=F.min("first_seen"),
                last_seen=F.max("last_seen"),
            )


class Completions(StreamJob):
    """Maintain the most frequent words for every prefix from a stream of posts.

    Counts only increase, so a prefix's new top-k is a subset of its previous top-k and the batch's words.
    """

    source = "posts"
    schema = "prefix string, pos bigint, suggestion string, n bigint"
    key = ("prefix",)

    def apply(self, batch: DataFrame, label: str) -> None:
        texts = materialize(extract_post_texts(batch))
        new_post_ids = self.table("seen_posts", "pid bigint").append_new(
            texts.select("pid"), "pid", label
        )
        increments = word_counts(
            explode_lines(texts.join(new_post_ids, "pid", "left_semi"), "content")
        )
        totals = self.table("word_counts", "word string, n bigint", "word").accumulate(
            increments, label
        )

        updates = explode_prefixes(totals.toDF("suggestion", "n"))
        stored_top_k = self.result.read(
            matching=updates.select("prefix").distinct()
        ).drop("pos")
        candidates = (
            updates.unionByName(stored_top_k)
            .groupBy("prefix", "suggestion")
            .agg(F.max("n").alias("n"))
        )
        self.result.upsert(top_by_frequency(candidates, "prefix", DEFAULT_TOP_K), label)
