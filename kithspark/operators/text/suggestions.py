"""Suggestion models built from phrase counts (``phrase``, ``n``; one row per phrase).

The completion model finishes a partially typed word and the next-word model continues a phrase. Both
rank by count and break ties alphabetically.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithspark.functions import text
from kithspark.functions.values import probability_text
from kithspark.operators.text.phrases import MAX_WORDS
from kithspark.plans.ordering import top_per_key
from kithspark.plans.scratch import materialize
from kithspark.plans.skew import skew_join

DEFAULT_TOP_K = 5
COUNT_THRESHOLD = 2


def top_by_frequency(df: DataFrame, key: str | list[str], top: int) -> DataFrame:
    """Return the ``top`` rows per key by ``n``, with ties broken by ``suggestion`` and the rank in ``pos``."""
    return top_per_key(df, key, [F.desc("n"), "suggestion"], top)


def get_vocabulary(counts: DataFrame) -> DataFrame:
    """Return the unigram counts as ``suggestion``, ``n``."""
    return counts.filter("NOT contains(phrase, ' ')").selectExpr(
        "phrase AS suggestion", "n"
    )


def explode_prefixes(
    words: DataFrame, column: str = "suggestion", whole: bool = False
) -> DataFrame:
    """Return one row per non-empty ``prefix`` of each word, including the full word only if ``whole``."""
    max_length = f"length({column})" if whole else f"length({column}) - 1"
    return (
        words.filter(f"{max_length} >= 1")
        .withColumn("_length", F.expr(f"explode(sequence(1, {max_length}))"))
        .withColumn("prefix", F.expr(f"left({column}, _length)"))
        .drop("_length")
    )


def get_continuations(counts: DataFrame, threshold: int = COUNT_THRESHOLD) -> DataFrame:
    """Split multi-word phrases with a count above ``threshold`` into ``context``, ``suggestion``, ``n``."""
    phrase = F.col("phrase")
    return counts.filter(phrase.contains(" ") & (F.col("n") > threshold)).select(
        text.phrase_context(phrase).alias("context"),
        text.last_words(phrase).alias("suggestion"),
        "n",
    )


def prefix_completions(counts: DataFrame, top: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the most frequent words that extend each prefix: ``prefix``, ``pos``, ``suggestion``, ``n``."""
    ranked = top_by_frequency(explode_prefixes(get_vocabulary(counts)), "prefix", top)
    return ranked.select("prefix", "pos", "suggestion", "n")


def build_next_word_model(
    counts: DataFrame, threshold: int = COUNT_THRESHOLD, top: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top next words per context: ``context``, ``pos``, ``suggestion``, ``n``, ``probability``.

    Probabilities are normalized over all of the context's phrases above the threshold, not only the
    top ones. Totals use a separate aggregation because a window sum would shuffle every phrase
    of a frequent context to a single task.
    """
    candidates = get_continuations(counts, threshold)
    totals = candidates.groupBy("context").agg(F.sum("n").alias("total"))
    ranked = top_by_frequency(candidates, "context", top).join(totals, "context")
    return ranked.selectExpr(
        "context", "pos", "suggestion", "n", "n / total AS probability"
    )


def to_completion_cells(completions: DataFrame) -> DataFrame:
    """Convert completions to the suggestion table schema, using the count as the score."""
    return completions.selectExpr(
        "prefix AS lookup_key",
        "'prefix' AS kind",
        "pos",
        "suggestion",
        "n",
        "double(n) AS score",
    )


def to_next_word_cells(model: DataFrame) -> DataFrame:
    """Convert a next-word model to the suggestion table schema, using the probability as the score."""
    return model.selectExpr(
        "context AS lookup_key",
        "'next' AS kind",
        "pos",
        "suggestion",
        "n",
        "probability AS score",
    )


def build_suggestion_models(
    counts: DataFrame, threshold: int = COUNT_THRESHOLD, top: int = DEFAULT_TOP_K
) -> DataFrame:
    """Build and union both models: ``lookup_key``, ``kind``, ``pos``, ``suggestion``, ``n``, ``score``."""
    completions = to_completion_cells(prefix_completions(counts, top))
    return completions.unionByName(
        to_next_word_cells(build_next_word_model(counts, threshold, top))
    )


def deduplicate_cells(models: DataFrame) -> DataFrame:
    """Deduplicate by lookup key and suggestion, preferring the row from the next-word model."""
    return top_per_key(
        models, ["lookup_key", "suggestion"], [_is_completion()], 1, "_pos"
    ).drop("_pos")


def to_wide_rows(models: DataFrame) -> DataFrame:
    """Return one serving row per ``lookup_key``: a map ``f1`` from word to score string, and ``n_cells``."""
    value = F.when(_is_completion(), F.col("n").cast("string")).otherwise(
        probability_text(F.col("score"))
    )
    # A key has at most 2 * ``top`` rows, so one shuffle by key covers both deduplication and aggregation.
    cells = deduplicate_cells(models.repartition("lookup_key"))
    return cells.groupBy("lookup_key").agg(
        F.map_from_entries(
            F.sort_array(F.collect_list(F.struct("suggestion", value)))
        ).alias("f1"),
        F.count("*").alias("n_cells"),
    )


def _is_completion() -> Column:
    return F.col("kind") == "prefix"


def lookup_with_backoff(df: DataFrame, column: str, lookup_df: DataFrame) -> DataFrame:
    """Add the ``answer`` for the longest suffix of a phrase column that is a known context.

    ``lookup_df`` has one row per ``context``. The answer is null if no suffix matches. Phrases shorter
    than the suffix length use their full text as the join key, which avoids skew from null keys.
    """
    joined = df
    lengths = range(MAX_WORDS - 1, 0, -1)
    for length in lengths:
        with_suffix = joined.withColumn(
            "_ending", text.last_words(F.col(column), length)
        )
        suffix_lookup = lookup_df.selectExpr(
            "context AS _ending", f"answer AS _answer{length}"
        )
        joined = skew_join(with_suffix, suffix_lookup, "_ending", "left")
    longest_match = F.coalesce(*(f"_answer{length}" for length in lengths))
    return joined.select(*df.columns, longest_match.alias("answer"))


def extend_phrases(model: DataFrame, max_added: int = 5) -> DataFrame:
    """Greedily extend every context of a next-word model by repeatedly appending the most likely word.

    Returns ``context``, ``completion``, ``n_added`` and ``probability``, the product over the
    added words. The model is read many times and should be materialized.

    The next word depends only on a phrase's last words, which many phrases share. Each iteration therefore
    looks up the distinct suffixes and joins them back once. Finished phrases skip later iterations.
    """
    top_words = model.filter("pos = 1").selectExpr(
        "context", "struct(suggestion, probability) AS answer"
    )
    active = top_words.selectExpr(
        "context", "context AS completion", "0L AS n_added", "1D AS probability"
    )
    finished = []
    for _ in range(max_added):
        active = active.withColumn(
            "ending", text.last_words(F.col("completion"), MAX_WORDS - 1)
        )
        next_words = lookup_with_backoff(
            active.select("ending").distinct(), "ending", top_words
        )
        extended = skew_join(active, next_words, "ending").selectExpr(
            "context",
            "concat_ws(' ', completion, answer.suggestion) AS completion",
            "n_added + int(answer IS NOT NULL) AS n_added",
            "probability * nvl(answer.probability, 1) AS probability",
            "answer IS NULL AS has_ended",
        )
        extended = materialize(extended)
        finished.append(extended.filter("has_ended").drop("has_ended"))
        active = extended.filter("NOT has_ended").drop("has_ended")
    return reduce(DataFrame.union, finished, active)
