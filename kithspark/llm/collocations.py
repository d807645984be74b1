"""Collocation extraction: find phrases whose two sides are strongly associated at every split point.

All frequent phrases are counted into one sorted stream. A merge in suffix order gives each phrase the counts
of its suffixes and left extensions; a merge in prefix order gives the counts of its prefixes and right
extensions. No phrase hashing or lookups are needed; see :mod:`kithspark.llm.count_streams`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithspark.llm.count_streams import (
    count_phrases,
    key_part,
    key_words,
    join_prefixes_and_extensions,
    reverse_key_words,
)
from kithspark.llm.storage import settle
from kithspark.plans.ordering import number_rows_by_range

# Scores are Dice coefficients, scaled by this factor and truncated to integers.
SCORE_SCALE = 1_000_000


def find_collocations(
    docs: DataFrame,
    group_col: Column,
    max_words: int = 4,
    min_count: int = 30,
    absorbed_percent: int = 80,
) -> DataFrame:
    """Score phrases of 2 to ``max_words`` words that occur at least ``min_count`` times in a ``group_col`` group.

    Texts are read in full, ASCII-lowercased, and split at punctuation and line breaks. Output columns:
    ``part`` (the group), ``phrase``, ``count``, ``part_words`` (the group's word count), and the ``score``,
    ``left_count`` and ``right_count`` of the lowest-scoring two-way split, with ties going to the earliest.
    A phrase is dropped if a longer phrase containing it has at least ``absorbed_percent`` percent of its
    count. Counts never increase as a phrase grows, so checking one-word extensions is sufficient.

    Null and empty texts contribute nothing, duplicate rows are each counted, a null group becomes the empty
    string, other columns are ignored, and empty input returns no rows.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("max_words must be at least 2 and min_count at least 1")
    texts = docs.select(
        F.coalesce(group_col.cast("string"), F.lit("")).alias("part"), "text"
    )
    counts = count_phrases(texts, max_words, min_count).withColumn(
        "extension", F.lit(0).cast("long")
    )
    n_rows, key = counts.count(), F.col("key")
    for col_name in ("rights", "lefts"):
        counts = join_prefixes_and_extensions(
            counts.withColumn("key", reverse_key_words(key)), n_rows
        )
        counts = counts.withColumnRenamed("beginnings", col_name)

    split_sql = f"""struct(
        CAST(count AS decimal(19)) * {2 * SCORE_SCALE} div (lefts[k] + rights[size(rights) - k]) AS score, k,
        lefts[k] AS left_count, rights[size(rights) - k] AS right_count)"""
    return (
        counts.filter(
            f"size(lefts) > 1 AND 100BD * extension < {absorbed_percent}BD * count"
        )
        .withColumn(
            "cut",
            F.expr(
                f"array_min(transform(sequence(1, size(lefts) - 1), k -> {split_sql}))"
            ),
        )
        .select(
            key_part(key).alias("part"),
            F.array_join(key_words(key), " ").alias("phrase"),
            "count",
            F.col("lefts")[0].alias("part_words"),
            "cut.score",
            "cut.left_count",
            "cut.right_count",
        )
    )


def rank_collocations(collocations: DataFrame) -> DataFrame:
    """Add a ``rank`` per ``part`` to :func:`find_collocations` output: by descending score and count, then byte order."""
    return number_rows_by_range(
        settle(collocations),
        "part",
        [F.desc("score"), F.desc("count"), "phrase"],
        "rank",
    )
