"""Phrase counting with the Suffix-sigma method of Berberich and Bedathur (2013).

All phrases that start at a given word are prefixes of the longest one, that word's *suffix*. Only suffixes
are shuffled, which is one row per word instead of five. After sorting, the suffixes that start with a phrase
form a contiguous run whose length is the phrase's count. No phrase table is held in memory.

Suffixes are partitioned by their first word. If that word is a hot key, they are partitioned by their first
two words, and so on. The few shorter prefixes this skips are counted separately with map-side aggregation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithspark.operators.text.phrases import (
    MAX_WORDS,
    ngrams,
    tokenize_lines,
    leading_word_windows,
)
from kithspark.plans.parallel import repartition_by_keys
from kithspark.plans.skew import find_hot_keys

# Fraction of lines sampled to detect hot phrases. Sampling affects only partitioning, not the counts.
SAMPLED_LINES = 0.02


def _partition_prefix_length(lines: DataFrame, max_words: int) -> Column | None:
    """Return the number of words in each ``suffix``'s partition key, or None if it is always one.

    At most ``MAX_SPLIT_KEYS`` hot phrases are split.
    """
    sample = ngrams(lines.sample(SAMPLED_LINES, seed=0), max_words=max_words)
    sample = sample.selectExpr(
        "xxhash64(phrase) AS digest", f"{1 / SAMPLED_LINES}D AS n"
    )
    hot_keys = find_hot_keys(sample, "digest", "n")
    if hot_keys is None:
        return None
    digests = ", ".join(f"{digest}L" for (digest,) in hot_keys.collect())
    cases = (
        f"WHEN n_words < {k} OR xxhash64(substring_index(suffix, ' ', {k})) NOT IN ({digests}) THEN {k}"
        for k in range(1, max_words + 1)
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE {max_words + 1} END")


def _count_prefix_runs(suffixes: DataFrame, max_words: int) -> DataFrame:
    """Count the prefixes of at least ``depth`` words, emitting each from the last suffix in its run."""
    lengths = range(1, max_words + 1)
    partition_key = F.expr("substring_index(suffix, ' ', depth)")
    window = Window.partitionBy("route").orderBy("suffix")
    cumulative = window.rowsBetween(Window.unboundedPreceding, 0)
    mismatch_template = "WHEN NOT startswith(previous, substring_index(suffix, ' ', {0}) || ' ') THEN {0} - 1"
    mismatch_cases = map(mismatch_template.format, lengths)
    run_starts = (
        F.max(F.when(F.col("shared") < k, F.col("place"))).over(cumulative)
        for k in lengths
    )
    return (
        repartition_by_keys(suffixes.select("suffix", "depth"), partition_key)
        .withColumn("route", partition_key)
        .withColumns(
            {
                "place": F.count("*").over(cumulative),
                "previous": F.lag("suffix", 1, "").over(window),
            }
        )
        .withColumn(
            "shared", F.expr(f"CASE {' '.join(mismatch_cases)} ELSE {max_words} END")
        )
        .withColumns(
            {
                "starts": F.array(*run_starts),
                "going_on": F.lead("shared", 1, 0).over(window),
            }
        )
        .withColumn(
            "n_words",
            F.expr("octet_length(suffix) - octet_length(replace(suffix, ' '))"),
        )
        .filter("going_on < n_words")
        .withColumn(
            "k", F.expr("explode(sequence(greatest(going_on + 1, depth), n_words))")
        )
        .selectExpr(
            "substring_index(suffix, ' ', k) AS phrase",
            "place - starts[k - 1] + 1 AS n",
        )
    )


def counts_from_suffixes(lines: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """Count the occurrences (``n``) of each ``phrase`` of up to ``max_words`` words.

    ``lines`` is scanned more than once.
    """
    depth = _partition_prefix_length(lines, max_words)
    word_windows = leading_word_windows(tokenize_lines(lines), max_words)
    suffixes = word_windows.select(
        F.concat_ws(" ", *word_windows.columns, F.lit("")).alias("suffix"),
        sum(
            F.col(column).isNotNull().cast("int") for column in word_windows.columns
        ).alias("n_words"),
    )
    if depth is None:
        return _count_prefix_runs(suffixes.withColumn("depth", F.lit(1)), max_words)
    # Wrap in a generator so the depth is evaluated once, not again in every filter that uses it.
    suffixes = suffixes.withColumn("depth", F.explode(F.array(depth)))
    skipped = suffixes.filter("depth > 1").withColumn(
        "k", F.expr("explode(sequence(1, depth - 1))")
    )
    hot_counts = skipped.groupBy(
        F.expr("substring_index(suffix, ' ', k) AS phrase")
    ).agg(F.count("*").alias("n"))
    return _count_prefix_runs(suffixes.filter("depth <= n_words"), max_words).union(
        hot_counts
    )
