"""Search bar autocomplete. ``inputs`` has the columns ``input_id``, ``user_id`` and ``typed_text``.

Inputs are highly repetitive, so suggestions are computed once per distinct
query and then joined back to the inputs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithspark.functions import text
from kithspark.operators.text.phrases import MAX_WORDS, explode_lines, word_counts
from kithspark.operators.text.suggestions import (
    COUNT_THRESHOLD,
    DEFAULT_TOP_K,
    lookup_with_backoff,
    get_continuations,
    get_vocabulary,
    top_by_frequency,
    explode_prefixes,
)
from kithspark.plans.lookup import LookupTable
from kithspark.plans.ordering import top_per_key
from kithspark.plans.scratch import materialize, save_with_metrics
from kithspark.plans.skew import skew_join

MIN_TYPO_LENGTH = 3


def _parse_inputs(inputs: DataFrame) -> DataFrame:
    """Add the normalized text as ``typed``, its last word as ``prefix``, and the ``mid_word`` flag."""
    normalized_text = F.array_join(text.words(F.col("typed_text")), " ")
    # Wrap in a generator so the text is normalized once, not again in every downstream filter and join.
    normalized = inputs.select(
        "input_id",
        "user_id",
        F.expr("NOT endswith(typed_text, ' ') AS mid_word"),
        F.explode(F.array(normalized_text)).alias("typed"),
    )
    return normalized.withColumn("prefix", text.last_words(F.col("typed")))


def suggest(inputs: DataFrame, models: DataFrame) -> DataFrame:
    """Complete the current word or, after a space, predict the next one from the longest known context.

    ``models`` is the output of :func:`~kithspark.operators.text.suggestions.build_suggestion_models`.
    An input without suggestions gets one row with ``pos`` 0 and nulls.
    """
    contexts = models.filter("kind = 'next' AND pos = 1").selectExpr(
        "lookup_key AS context", "lookup_key AS answer"
    )
    parsed = _parse_inputs(inputs)
    prefix_queries = parsed.filter("mid_word IS NOT FALSE").selectExpr(
        "input_id", "'prefix' AS kind", "prefix AS lookup_key"
    )
    next_word_queries = lookup_with_backoff(
        parsed.filter("NOT mid_word"), "typed", contexts
    ).selectExpr("input_id", "'next' AS kind", "answer AS lookup_key")
    suggestions = skew_join(
        prefix_queries.union(next_word_queries), models, ["kind", "lookup_key"], "left"
    )
    return suggestions.selectExpr(
        "input_id",
        "nvl(pos, 0) AS pos",
        "nvl2(pos, kind, NULL) AS kind",
        "nvl2(pos, lookup_key, NULL) AS lookup_key",
        "suggestion",
        "score",
    )


def get_lookup_keys(inputs: DataFrame) -> DataFrame:
    """Return each ``lookup_key`` :func:`suggest` may need: a last word, or a phrase suffix before a space."""
    lengths = F.expr(f"explode(sequence(1, if(mid_word, 1, {MAX_WORDS - 1})))")
    suffixes = _parse_inputs(inputs).filter("typed != ''").withColumn("length", lengths)
    return suffixes.selectExpr(
        "substring_index(typed, ' ', -length) AS lookup_key"
    ).distinct()


def suggest_by_key(inputs: DataFrame, models: LookupTable) -> DataFrame:
    """Run :func:`suggest` with a single read of only the model rows that the inputs may need."""
    return suggest(
        inputs, materialize(models.read(materialize(get_lookup_keys(inputs))))
    )


def find_coverage_gaps(
    inputs: DataFrame, models: DataFrame, counts: DataFrame
) -> DataFrame:
    """Count the inputs and distinct users that received no suggestions, per ``last_word``.

    ``reason`` is ``unknown_word`` if the word is missing from ``counts``, which more training text would fix.
    For a known word it is ``no_continuation`` after a space, and otherwise ``complete_word``. The latter is
    not a real gap: the word was typed in full and is not a prefix of any longer word.
    """
    unmatched = suggest(inputs, models).filter("pos = 0")
    gaps = (
        _parse_inputs(inputs.join(unmatched, "input_id", "left_semi"))
        .filter("prefix != ''")
        .groupBy(
            F.expr("if(mid_word, 'prefix', 'next') AS kind"),
            F.col("prefix").alias("last_word"),
        )
        .agg(
            F.count("*").alias("n_inputs"), F.count_distinct("user_id").alias("n_users")
        )
    )
    vocab = counts.filter("NOT contains(phrase, ' ')").selectExpr(
        "phrase AS last_word", "true AS is_known"
    )
    reason = "nvl2(is_known, if(kind = 'prefix', 'complete_word', 'no_continuation'), 'unknown_word')"
    flagged_gaps = gaps.join(vocab, "last_word", "left")
    return flagged_gaps.selectExpr(
        "kind", "last_word", f"{reason} AS reason", "n_inputs", "n_users"
    )


def complete_in_context(
    inputs: DataFrame,
    counts: DataFrame,
    threshold: int = COUNT_THRESHOLD,
    top: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Complete a partially typed word with the words that most often follow the previous word."""
    join_keys = ["context", "prefix"]
    parsed = (
        _parse_inputs(inputs)
        .filter("mid_word AND contains(typed, ' ')")
        .select(
            "input_id",
            "prefix",
            text.last_words(text.phrase_context(F.col("typed"))).alias("context"),
        )
    )
    bigrams = get_continuations(
        counts.filter(text.word_count(F.col("phrase")) == 2), threshold
    )
    matches = skew_join(
        explode_prefixes(bigrams),
        parsed.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    suggestions = top_by_frequency(matches, join_keys, top)
    return skew_join(parsed, suggestions, join_keys).select(
        "input_id", "pos", "suggestion", "n"
    )


def _materialize_with_max_length(df: DataFrame, column: str) -> tuple[DataFrame, int]:
    df, metrics = save_with_metrics(materialize, df, longest=F.max(F.length(column)))
    return df, metrics["longest"] or 0


def complete_fuzzy(
    inputs: DataFrame, counts: DataFrame, top: int = DEFAULT_TOP_K
) -> DataFrame:
    """For each ``fragment`` that is not a known prefix, suggest words with a prefix at edit distance 1.

    Both sides are expanded into patterns with at most one single-character wildcard and matched in
    an equi-join. The number of prefixes a pattern can match is bounded by the alphabet size. Only each
    prefix's top words are joined, since no other word can rank in a fragment's top results.
    """
    queries = _parse_inputs(inputs).filter(
        f"mid_word AND length(prefix) >= {MIN_TYPO_LENGTH}"
    )
    queries, max_query_length = _materialize_with_max_length(
        queries.select("prefix").distinct(), "prefix"
    )
    vocab, max_word_length = _materialize_with_max_length(
        get_vocabulary(counts), "suggestion"
    )
    completions = top_by_frequency(explode_prefixes(vocab, whole=True), "prefix", top)
    fragments = queries.join(completions.hint("merge"), "prefix", "left_anti")
    # Each string yields one pattern per character, so drop strings too long to match the other side.
    fragments = fragments.filter(F.length("prefix") <= max_word_length + 1)
    completions = completions.filter(F.length("prefix") <= max_query_length + 1)

    prefix = F.col("prefix")
    wildcard_pos = F.col("gap")
    shortened = text.remove_char_at(prefix, wildcard_pos)
    vocab_patterns = completions.withColumn(
        "gap", F.expr("explode(sequence(0, length(prefix)))")
    ).select("gap", shortened.alias("rest"), "suggestion", "n")
    wrong_character = F.struct(wildcard_pos, shortened.alias("rest"))
    missing_character = F.struct(wildcard_pos, prefix.alias("rest"))
    extra_character = F.struct(F.lit(0).alias("gap"), shortened.alias("rest"))
    query_patterns = fragments.withColumn(
        "gap", F.expr("explode(sequence(1, length(prefix) + 1))")
    ).select(
        prefix.alias("fragment"),
        F.inline(F.array(wrong_character, missing_character, extra_character)),
    )

    # Spark's size estimates ignore explode, so without the hint it might broadcast a large side.
    candidates = skew_join(
        query_patterns, vocab_patterns.hint("merge"), ["gap", "rest"]
    )
    ranked = top_by_frequency(
        candidates.select("fragment", "suggestion", "n").distinct(), "fragment", top
    )
    return ranked.select("fragment", "pos", "suggestion", "n")


def complete_personalized(
    inputs: DataFrame,
    post_texts: DataFrame,
    completions: DataFrame,
    top: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Complete a prefix, ranking words from the user's own posts above the general completions.

    ``post_texts`` has one row per post, with ``uid`` and ``content``. ``own_n`` is the word's count in
    the user's posts and ``general_pos`` is its rank among the general completions, if any.
    """
    join_keys = ["user_id", "prefix"]
    parsed = _parse_inputs(inputs).filter(
        "mid_word AND user_id IS NOT NULL AND prefix != ''"
    )
    queries = parsed.select(*join_keys).distinct()

    lines = explode_lines(
        post_texts.withColumnRenamed("uid", "user_id"), "content", ["user_id"]
    )
    user_words = word_counts(lines, ["user_id"]).toDF("user_id", "suggestion", "own_n")
    # Filter by first character before exploding prefixes, since few of a user's words match their queries.
    initials = queries.selectExpr("user_id", "left(prefix, 1) AS initial").distinct()
    user_words = user_words.withColumn("initial", F.expr("left(suggestion, 1)"))
    user_words = skew_join(user_words, initials, initials.columns, "left_semi").drop(
        "initial"
    )
    user_matches = skew_join(
        explode_prefixes(user_words), queries, join_keys, "left_semi"
    )
    general_matches = skew_join(
        queries,
        completions.selectExpr("prefix", "suggestion", "pos AS general_pos"),
        "prefix",
    )
    candidates = (
        user_matches.unionByName(general_matches, allowMissingColumns=True)
        .groupBy(*join_keys, "suggestion")
        .agg(
            F.expr("nvl(max(own_n), 0) AS own_n"),
            F.min("general_pos").alias("general_pos"),
        )
    )
    order = [F.desc("own_n"), F.asc_nulls_last("general_pos"), "suggestion"]
    suggestions = top_per_key(candidates, join_keys, order, top)
    return skew_join(parsed, suggestions, join_keys).select(
        "input_id", "pos", "suggestion", "own_n", "general_pos"
    )


def complete_user_names(
    accounts: DataFrame, follower_counts: DataFrame, top: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the most-followed users for each lowercased prefix of any part of their name."""
    names = (
        accounts.filter("user_name IS NOT NULL")
        .groupBy("user_id")
        .agg(F.min("user_name").alias("name"))
    )
    parts = F.array_remove(F.split(F.lower("name"), " "), "")
    prefixes = F.transform(
        parts,
        lambda part: F.transform(
            F.sequence(F.lit(1), F.length(part)), lambda n: F.left(part, n)
        ),
    )
    candidates = (
        names.join(follower_counts, "user_id", "left")
        .fillna({"followers": 0})
        .withColumn("prefix", F.explode(F.array_distinct(F.flatten(prefixes))))
    )
    ranked = top_per_key(candidates, "prefix", [F.desc("followers"), "user_id"], top)
    return ranked.select("prefix", "pos", "user_id", "name", "followers")
