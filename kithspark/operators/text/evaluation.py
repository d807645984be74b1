"""Quality and size metrics for the suggestion models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithspark.functions import text
from kithspark.operators.text.phrases import (
    MAX_WORDS,
    word_counts,
    count_word_histories,
)
from kithspark.operators.text.suggestions import (
    DEFAULT_TOP_K,
    lookup_with_backoff,
    get_continuations,
)

SWEEP_THRESHOLDS = (0, 1, 2, 5, 10, 20, 50)


def evaluate_prediction_accuracy(model: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute a next-word model's hit counts and mean reciprocal rank by matched context length.

    Every word except the first of each line is a test case. ``context_words`` is 0 when no suffix of
    the preceding words is in the model.
    """
    ranked_words = F.sort_array(F.collect_list(F.struct("pos", "suggestion")))[
        "suggestion"
    ]
    predictions = model.groupBy("context").agg(
        F.struct(
            text.word_count(F.col("context")).alias("n_words"),
            ranked_words.alias("words"),
        ).alias("answer")
    )
    cases = lookup_with_backoff(
        count_word_histories(lines).filter("history != ''"), "history", predictions
    ).selectExpr(
        "nvl(answer.n_words, 0) AS context_words",
        "n",
        "array_position(answer.words, word) AS pos",
    )
    return cases.groupBy("context_words").agg(
        F.expr("sum(n) AS n_cases"),
        F.expr("sum(if(pos = 1, n, 0)) AS hits_first"),
        F.expr("sum(if(pos > 0, n, 0)) AS hits_any"),
        F.expr("sum(if(pos > 0, n / pos, 0)) / sum(n) AS mean_reciprocal_rank"),
    )


def evaluate_keystroke_savings(completions: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute keystroke savings by word length, assuming each word is accepted as soon as it is suggested."""
    min_prefix_lengths = completions.groupBy(F.col("suggestion").alias("word")).agg(
        F.min(F.length("prefix")).alias("typed")
    )
    return (
        word_counts(lines)
        .join(min_prefix_lengths, "word", "left")
        .groupBy(F.expr("bigint(length(word)) AS word_length"))
        .agg(
            F.expr("sum(n) AS n_words"),
            F.expr("sum(nvl2(typed, n, 0)) AS n_completed"),
            F.expr("sum(n * nvl(length(word) - typed, 0)) AS saved"),
        )
        .withColumn("saved_share", F.expr("saved / (n_words * word_length)"))
    )


def sweep_thresholds(
    counts: DataFrame,
    thresholds: Sequence[int] = SWEEP_THRESHOLDS,
    top: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Compute the next-word table's size and share of counts retained, per threshold and phrase length.

    All thresholds are evaluated as columns of the same two aggregations, so the counts are shuffled once.
    """
    context_stats = (
        get_continuations(counts, threshold=-1)
        .groupBy("context")
        .agg(
            F.sum("n").alias("total"),
            *(
                F.expr(f"count_if(n > {threshold}) AS phrases{i}")
                for i, threshold in enumerate(thresholds)
            ),
            *(
                F.expr(f"sum(if(n > {threshold}, n, 0)) AS kept{i}")
                for i, threshold in enumerate(thresholds)
            ),
        )
    )
    threshold_metrics = [F.expr(f"""struct(
                {threshold}L AS threshold,
                sum(phrases{i}) AS n_phrases,
                count_if(phrases{i} > 0) AS n_contexts,
                sum(least(phrases{i}, {top})) AS n_cells,
                try_divide(sum(kept{i}), sum(total)) AS kept_share
            )""") for i, threshold in enumerate(thresholds)]
    phrase_lengths = counts.sparkSession.range(2, MAX_WORDS + 1, numPartitions=1).toDF(
        "n_words"
    )
    return (
        context_stats.withColumn("n_words", text.word_count(F.col("context")) + 1)
        .filter(F.col("n_words") <= MAX_WORDS)
        .unionByName(phrase_lengths, allowMissingColumns=True)
        .fillna(0)
        .groupBy("n_words")
        .agg(F.inline(F.array(*threshold_metrics)))
        .select(
            "threshold", "n_words", "n_phrases", "n_contexts", "n_cells", "kept_share"
        )
    )
