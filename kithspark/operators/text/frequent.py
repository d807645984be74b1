"""Frequent phrase mining: find phrases above a count threshold without counting the long tail."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithspark.operators.text.phrases import (
    MAX_WORDS,
    in_portions,
    tokenize_lines,
    leading_word_windows,
)
from kithspark.operators.text.suggestions import COUNT_THRESHOLD
from kithspark.plans.parallel import repartition_by_keys
from kithspark.plans.scratch import materialize, save_with_metrics
from kithspark.plans.sieve import BloomFilter
from kithspark.plans.skew import skew_join

# Longer phrases are keyed by a 128-bit digest, because building the text of every prefix is quadratic.
SPELLED_WORDS = 16


def frequent_phrases(
    lines: DataFrame, threshold: int = COUNT_THRESHOLD, max_words: int = MAX_WORDS
) -> DataFrame:
    """Return each ``phrase`` of up to ``max_words`` words whose count ``n`` exceeds the threshold.

    A phrase is never more frequent than its subphrases, so lengths are counted level by level, as in the
    Apriori algorithm. An n-gram occurrence is shuffled only if both of its (n-1)-grams are frequent. This
    is checked with a :class:`BloomFilter`, whose false positives shuffle extra rows but do not affect counts.
    """
    if max_words < 1:
        raise ValueError(f"no phrase has up to {max_words} words")
    tokenized = materialize(tokenize_lines(lines))
    levels = []
    bloom_filter = None
    for length in range(1, max_words + 1):
        ngrams = leading_word_windows(tokenized, length).dropna()
        word_cols = ngrams.columns
        for subphrase_cols in (word_cols[:-1], word_cols[1:]) if bloom_filter else ():
            ngrams = bloom_filter.sift(ngrams, F.concat_ws(" ", *subphrase_cols))
        counts = ngrams.groupBy(F.concat_ws(" ", *word_cols).alias("phrase")).agg(
            F.count("*").alias("n")
        )
        level, metrics = save_with_metrics(
            materialize, counts.filter(F.col("n") > threshold), n=F.count("*")
        )
        levels.append(level)
        if not metrics["n"] or length == max_words:
            break
        bloom_filter = BloomFilter(level.select("phrase"), metrics["n"])
    return reduce(DataFrame.union, levels)


def _phrase_digest(shortest: int) -> Column:
    """Hash the ``n_words`` words at ``start`` incrementally, in constant time per additional word."""
    running_window = (
        Window.partitionBy("line", "start")
        .orderBy("n_words")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    new_words = f"if(n_words = {shortest}, slice(words, start, n_words), slice(words, start + n_words - 1, 1))"
    hashes = (
        F.bit_xor(F.expr(f"xxhash64({sign}n_words, {new_words})")).over(running_window)
        for sign in "+-"
    )
    return F.concat_ws(" ", *map(F.hex, hashes))


def _extract_occurrences(
    texts: DataFrame, shortest: int, longest: int, name: Column
) -> DataFrame:
    """Extract the phrases in the length range at each of ``starts``, keyed by ``name``, with adjacent words."""
    lengths = F.expr(f"sequence({shortest}, least({longest}, size(words) - start + 1))")
    return (
        texts.withColumn("start", F.explode("starts"))
        .filter(f"size(words) - start + 1 >= {shortest}")
        .withColumn("n_words", F.explode(lengths))
        .selectExpr(
            "*",
            "get(words, start - 2) AS before",
            "get(words, start + n_words - 1) AS after",
        )
        .withColumn("name", name)
        .drop("words", "starts")
    )


def _add_extension_counts(counts: DataFrame, *extra_cols: str) -> DataFrame:
    """Aggregate each phrase's count ``n`` and its maximum extension counts ``n_left`` and ``n_right``."""
    return counts.groupBy("name", "n_words").agg(
        F.sum("n").alias("n"),
        F.expr("nvl(max(n_left), 0) AS n_left"),
        F.expr("nvl(max(n_right), 0) AS n_right"),
        *(F.min(name).alias(name) for name in extra_cols),
    )


def _prune_rare_occurrences(occurrences: DataFrame, threshold: int) -> DataFrame:
    """Keep all occurrences of phrases above the threshold, and of a few false positives.

    Most phrases are rare, and counting their hashes shuffles far less data than counting their text.
    """
    digest = F.xxhash64("name").alias("digest")
    counts = occurrences.groupBy(digest).agg(F.sum("copies").alias("n"))
    frequent, metrics = save_with_metrics(
        materialize, counts.filter(F.col("n") > threshold).drop("n"), n=F.count("*")
    )
    return BloomFilter(frequent, metrics["n"]).sift(occurrences, digest)


def find_recurring_phrases(
    lines: DataFrame, threshold: int = COUNT_THRESHOLD
) -> DataFrame:
    """Find closed frequent phrases of two or more words, with no upper limit on length.

    A phrase is frequent if its count exceeds the threshold, and closed if no one-word extension to the left
    or right has the same count. Columns: ``phrase``, ``n_words``, ``n`` and ``maximal``, which is true if no
    such extension is frequent.

    Each pass covers a band of lengths, doubling the maximum length. A start position advances to the next
    pass only if its phrase is still frequent and is not always preceded by the same word, since the same
    would hold for every longer phrase. A long repeated passage is therefore extended only from its first word.
    """
    with in_portions(lines) as chunked_lines:
        return _count_length_bands(chunked_lines, threshold)


class _LengthBand(NamedTuple):
    """A band's frequent ``phrases``, the next band's ``seeds``, and their candidate positions (``places``)."""

    phrases: DataFrame
    seeds: DataFrame
    places: DataFrame


def _is_extendable(longest: int, threshold: int) -> Column:
    return F.expr(f"n_words = {longest} AND n_left < n AND n_right > {threshold}")


def _count_band_by_text(
    active_texts: DataFrame,
    shortest: int,
    longest: int,
    threshold: int,
    seeds: DataFrame | None,
) -> _LengthBand:
    """Count a band's phrases keyed by text. ``seeds``, if given, holds the counts for the shortest length.

    Only frequent extensions matter, so phrases are counted up to one word beyond the band, and each frequent
    phrase contributes its count to the two phrases it extends. Occurrences that begin one word before a
    position in ``starts``, but not at one, are counted only as extensions.
    """
    phrase_text = F.expr("array_join(slice(words, start, n_words), ' ')")
    preceding_starts = (
        "array_except(transform(starts, start -> start - 1), array_append(starts, 0))"
    )
    stacked_starts = (
        f"stack(2, true, starts, false, {preceding_starts}) AS (at_start, starts)"
    )
    texts = active_texts.selectExpr("copies", "words", stacked_starts)
    occurrences = _extract_occurrences(
        texts, shortest if seeds is None else shortest + 1, longest + 1, phrase_text
    )
    counts = materialize(
        _prune_rare_occurrences(occurrences, threshold)
        .groupBy("name", "n_words", "at_start")
        .agg(F.sum("copies").alias("n"))
        .filter(F.col("n") > threshold)
    )
    partial_counts = counts.selectExpr("""stack(3,
            name, n_words, if(at_start, n, NULL), NULL, NULL,
            substring_index(name, ' ', 1 - n_words), n_words - 1, NULL, n, NULL,
            substring_index(name, ' ', n_words - 1), n_words - 1, NULL, NULL, n
        ) AS (name, n_words, n, n_left, n_right)""").filter(
        F.col("n_words").between(shortest, longest)
    )
    if seeds is not None:
        partial_counts = partial_counts.unionByName(seeds, allowMissingColumns=True)
    phrases = materialize(
        _add_extension_counts(partial_counts).filter(F.col("n") > threshold)
    )

    prefixes = phrases.filter(_is_extendable(longest, threshold)).selectExpr(
        "name AS stem"
    )
    extensions = counts.filter(f"at_start AND n_words > {longest}")
    extensions = extensions.withColumn("stem", F.substring_index("name", " ", longest))
    return _LengthBand(
        phrases.withColumnRenamed("name", "phrase"),
        skew_join(extensions, prefixes, "stem", "left_semi").select(
            "name", "n_words", "n"
        ),
        _extract_occurrences(active_texts, longest + 1, longest + 1, phrase_text),
    )


def _count_band_by_digest(
    active_texts: DataFrame, shortest: int, longest: int, threshold: int
) -> _LengthBand:
    """Count a band's phrases keyed by digest.

    Subphrases cannot be derived from a digest, so extension counts come from the adjacent words instead.
    """
    occurrences = _extract_occurrences(
        active_texts, shortest, longest, _phrase_digest(shortest)
    )
    partial_counts = (
        occurrences.selectExpr(
            "*", "stack(2, true, before, false, after) AS (is_left, word)"
        )
        .groupBy("name", "n_words", "is_left", "word")
        .agg(F.sum("copies").alias("n"), F.min(F.struct("line", "start")).alias("at"))
        .withColumn("n_left", F.expr("if(is_left AND word IS NOT NULL, n, 0)"))
        .withColumn("n_right", F.expr("if(NOT is_left AND word IS NOT NULL, n, 0)"))
        .withColumn("n", F.expr("if(is_left, n, 0)"))
    )
    counts = materialize(
        _add_extension_counts(partial_counts, "at").filter(F.col("n") > threshold)
    )
    with_words = skew_join(
        counts.withColumn("line", F.col("at.line")),
        active_texts.select("line", "words"),
        "line",
    )
    return _LengthBand(
        with_words.withColumn(
            "phrase", F.expr("array_join(slice(words, at.start, n_words), ' ')")
        ),
        counts.filter(_is_extendable(longest, threshold)).select("name"),
        occurrences.filter(f"n_words = {longest} AND after IS NOT NULL"),
    )


def _filter_to_seed_positions(
    active_texts: DataFrame, positions: DataFrame, seeds: DataFrame, n_seeds: int
) -> DataFrame:
    """Keep the texts that contain a seed, setting ``starts`` to the matching positions.

    Positions are joined by hash. A collision extends a phrase unnecessarily, but from all of its positions,
    so counts are unaffected. Words are shuffled as one string, which is less than half the size of an array.
    """
    digest = F.xxhash64("name").alias("digest")
    seeds = seeds.select(digest)
    positions = positions.select(digest, "line", "start")
    positions = skew_join(
        BloomFilter(seeds, n_seeds).sift(positions, F.col("digest")),
        seeds.distinct(),
        "digest",
    )
    starts = (
        repartition_by_keys(positions, "line")
        .groupBy("line")
        .agg(F.collect_list("start").alias("starts"))
    )
    texts = starts.join(
        active_texts.selectExpr("line", "copies", "array_join(words, ' ') AS text"),
        "line",
    )
    return materialize(
        texts.selectExpr("line", "copies", "split(text, ' ') AS words", "starts")
    )


def _count_length_bands(lines: DataFrame, threshold: int) -> DataFrame:
    grouped_lines = tokenize_lines(lines).groupBy(
        F.array_join("words", " ").alias("text")
    )
    texts = materialize(
        repartition_by_keys(
            grouped_lines.agg(F.count("*").alias("copies")), F.xxhash64("text")
        )
        .selectExpr(
            "monotonically_increasing_id() AS line",
            "split(text, ' ') AS words",
            "copies",
        )
        .filter("size(words) > 1")
    )
    active_texts = texts.withColumn("starts", F.expr("sequence(1, size(words) - 1)"))
    band_results = []
    shortest = 2
    longest = 2
    seeds = None
    while True:
        if longest <= SPELLED_WORDS:
            band = _count_band_by_text(
                active_texts, shortest, longest, threshold, seeds
            )
        else:
            band = _count_band_by_digest(active_texts, shortest, longest, threshold)
        closed_phrases = band.phrases.filter("greatest(n_left, n_right) < n")
        maximal_expr = f"greatest(n_left, n_right) <= {threshold} AS maximal"
        band_results.append(
            closed_phrases.selectExpr(
                "phrase", "bigint(n_words) AS n_words", "n", maximal_expr
            )
        )
        seeds, metrics = save_with_metrics(materialize, band.seeds, n=F.count("*"))
        if not metrics["n"]:
            return reduce(DataFrame.union, band_results)
        active_texts = _filter_to_seed_positions(
            active_texts, band.places, seeds, metrics["n"]
        )
        shortest, longest = longest + 1, 2 * longest
