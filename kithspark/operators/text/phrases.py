"""Tokenize lines of text and count their words and n-grams. N-grams never span lines."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithspark.functions import text
from kithspark.plans.parallel import (
    repartition_by_keys,
    scale_tasks_for_rows,
    estimate_task_count,
)
from kithspark.plans.scratch import materialize

MAX_WORDS = 5
# Average size of a word plus its space in ordinary prose. Used only to size tasks.
BYTES_PER_WORD = 6


def _estimate_phrase_count(df: DataFrame, column: str, max_words: int) -> int:
    return (
        max_words
        * (df.agg(F.sum(F.octet_length(column))).first()[0] or 0)
        // BYTES_PER_WORD
    )


@contextmanager
def in_portions(lines: DataFrame, max_words: int = MAX_WORDS) -> Iterator[DataFrame]:
    """Yield the lines repartitioned to bound the number of phrases per task within the context."""
    spark = lines.sparkSession
    n_phrases = _estimate_phrase_count(lines, "line", max_words)
    with scale_tasks_for_rows(spark, n_phrases):
        yield lines.repartition(estimate_task_count(spark, n_phrases))


def explode_lines(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """Explode a multi-line text column into one row per ``line``."""
    return df.select(*keep, F.explode(text.lines(F.col(column))).alias("line"))


def explode_tokens(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode each ``line`` into one row per ``word``, with its 1-based position ``pos``."""
    tokens = lines.select(
        *keep, F.posexplode(text.words(F.col("line"))).alias("pos", "word")
    )
    return tokens.withColumn("pos", F.expr("bigint(pos + 1)"))


def word_counts(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences (``n``) of each ``word``, overall or per group."""
    return explode_tokens(lines, by).groupBy(*by, "word").agg(F.count("*").alias("n"))


def tokenize_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Tokenize each ``line`` into a ``words`` array."""
    return lines.select(*keep, text.words(F.col("line")).alias("words"))


def leading_word_windows(tokenized_df: DataFrame, width: int) -> DataFrame:
    """Return one row per word ``w0`` with the words that follow it, null-padded at the end of the line.

    Expects the output of :func:`tokenize_lines`.
    """
    shifted = (
        F.expr(f"slice(words, {offset + 1}, size(words)) AS w{offset}")
        for offset in range(width)
    )
    return tokenized_df.select(F.inline(F.arrays_zip(*shifted)))


def _trailing_word_windows(
    lines: DataFrame, width: int, keep: Sequence[str]
) -> DataFrame:
    """Return one row per word ``w0`` with its preceding words (``w1`` is the nearest), null-padded.

    Zipping shifted copies of the word array is linear in the line length and, unlike
    ``transform``, supports code generation.
    """
    shifted = [
        F.expr(f"concat(array_repeat(string(null), {lag}), words) AS w{lag}")
        for lag in range(width)
    ]
    return (
        tokenize_lines(lines, keep)
        .select(*keep, F.inline(F.arrays_zip(*shifted)))
        .filter("w0 IS NOT NULL")
    )


def _window_columns(width: int) -> list[str]:
    return [f"w{lag}" for lag in reversed(range(width))]


def _concat_phrase(n_words: int) -> Column:
    concat_args = ", ' ', ".join(_window_columns(n_words))
    return F.expr(f"concat({concat_args})")


def ngrams(
    lines: DataFrame,
    min_words: int = 1,
    max_words: int = MAX_WORDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per occurrence of a ``phrase`` of ``n_words`` consecutive words."""
    if not 1 <= min_words <= max_words:
        raise ValueError(f"no phrase has from {min_words} to {max_words} words")
    ngram_array = F.array(*map(_concat_phrase, range(min_words, max_words + 1)))
    return (
        _trailing_word_windows(lines, max_words, keep)
        .select(*keep, F.posexplode(ngram_array).alias("n_words", "phrase"))
        .filter("phrase IS NOT NULL")
        .withColumn("n_words", F.expr(f"bigint(n_words + {min_words})"))
    )


def ngram_counts(lines: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """Count the occurrences (``n``) of each ``phrase`` of up to ``max_words`` words."""
    return (
        ngrams(lines, max_words=max_words)
        .groupBy("phrase")
        .agg(F.count("*").alias("n"))
    )


def document_phrase_counts(
    documents: DataFrame, max_words: int = MAX_WORDS
) -> DataFrame:
    """Count occurrences (``n``) and documents (``n_docs``) per phrase in a ``doc_id``, ``text`` table.

    The raw text is partitioned by document, so the per-document counts avoid shuffling the
    phrases, which are about fifteen times as large. The task count scales with the phrase count.
    """
    with scale_tasks_for_rows(
        documents.sparkSession, _estimate_phrase_count(documents, "text", max_words)
    ):
        lines = explode_lines(
            repartition_by_keys(documents, "doc_id"), "text", ["doc_id"]
        )
        per_document = (
            ngrams(lines, max_words=max_words, keep=["doc_id"])
            .groupBy("doc_id", "phrase")
            .count()
        )
        agg_exprs = F.sum("count").alias("n"), F.count("*").alias("n_docs")
        return materialize(per_document.groupBy("phrase").agg(*agg_exprs))


def count_word_histories(lines: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """Count how often (``n``) each ``word`` follows each ``history``, as language model prediction targets.

    The history is up to ``max_words - 1`` preceding words of the line, and is empty for the first word.
    """
    history = F.concat_ws(" ", *_window_columns(max_words)[:-1])
    return (
        _trailing_word_windows(lines, max_words, ())
        .groupBy(history.alias("history"), F.col("w0").alias("word"))
        .agg(F.count("*").alias("n"))
    )


def count_cooccurrences(lines: DataFrame, reach: int) -> DataFrame:
    """Count co-occurrences (``n``) of each ``word`` and ``neighbour`` at most ``reach`` words apart."""
    preceding_word = F.explode(F.array(*_window_columns(reach + 1)[:-1]))
    return (
        _trailing_word_windows(lines, reach + 1, ())
        .select("w0", preceding_word.alias("earlier"))
        .filter("earlier IS NOT NULL")
        .groupBy(
            F.least("w0", "earlier").alias("low"),
            F.greatest("w0", "earlier").alias("high"),
        )
        .agg(F.expr("count(*) + count_if(w0 = earlier) AS n"))
        .selectExpr("explode(array_distinct(array(low, high))) AS word", "*")
        .selectExpr("word", "if(word = low, high, low) AS neighbour", "n")
    )
