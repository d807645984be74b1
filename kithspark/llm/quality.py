"""Telling prose from junk: two fixed rules, then robust outliers per language and source.

Everything here is built-in expressions. Words are runs of anything but ASCII white space; a null
text has none, and so fails the rules. A null id, language or source is a value like any other. Texts
count whole, however long; a distance exactly at the cutoff is kept; no documents give no rows; and
other columns play no part.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithspark.llm.corpus import doc_key, anti_join_docs
from kithspark.llm.mcd import (
    chi_square_quantile,
    fit_robust_estimates,
    squared_distance_sql,
)
from kithspark.llm.storage import settle
from kithspark.plans.skew import skew_join

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Words in a window whose repeats are counted; a power of two.
REPEAT_WINDOW = 8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_CHARACTER_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^a-z\x20\x09-\x0D\p{L}\p{M}]",
}

# The axes of a document's statistic vector, each with the spread that is harmless even in a source
# whose documents all agree on it. The arcsine of a root gives shares of any size the same noise.
FEATURE_STD_FLOORS = {
    "ln(word_chars / n_words)": 0.06,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.04,
    "asin(sqrt(n_non_letters / word_chars))": 0.08,
    "asin(sqrt(n_echoes / n_words))": 0.05,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
}


def _pair_hashes_sql(hashes: str, distance: int) -> str:
    """SQL for the hash of each of the hashes with the one ``distance`` places on."""
    n = f"greatest(size({hashes}) - {distance}, 0)"
    halves = f"slice({hashes}, 1, {n}), slice({hashes}, {distance + 1}, {n})"
    return f"zip_with({halves}, (a, b) -> xxhash64(a, b))"


def _let_sql(name: str, value: str, body: str) -> str:
    """SQL that computes a value once, however often a lambda in the body reads it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _repeated_word_count_sql(windows: str) -> str:
    """SQL for the words in windows whose hash is not unique. Only texts that have any are sorted."""
    by_hash = f"sort_array(transform({windows}, (hash, at) -> named_struct('hash', hash, 'at', at)))"
    twice = "filter(sorted, (w, i) -> w.hash = get(sorted, i - 1).hash OR w.hash = get(sorted, i + 1).hash)"
    starts = _let_sql("sorted", by_hash, f"sort_array({twice}.at)")
    own_words = (
        f"transform(starts, (at, i) -> least(get(starts, i + 1) - at, {REPEAT_WINDOW}))"
    )
    covered = _let_sql(
        "starts", starts, f"aggregate({own_words}, 0L, (total, n) -> total + n)"
    )
    return f"if(size(array_distinct({windows})) = size({windows}), 0L, {covered})"


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_key``, ``lang``, ``source`` and counts over the whole text.

    ``word_chars`` are the code points in words, ``n_lines`` the lines with a word, ``n_dup_lines``
    those equal to an earlier one, ``n_echoes`` the words equal to the one before, and
    ``n_repeat_words`` the words in windows that the text holds twice or more, the first included.
    """
    rows = docs.select(
        doc_key(), "lang", "source", F.coalesce("text", F.lit("")).alias("text")
    )
    rows = rows.withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0),
            "lines": F.filter(
                F.split("text", r"\n"), lambda line: line.rlike(_WORD_PATTERN)
            ),
            **{
                name: F.regexp_count("text", F.lit(kind))
                for name, kind in _CHARACTER_COUNT_PATTERNS.items()
            },
        }
    )
    rows = rows.selectExpr(
        "* EXCEPT (text, words, lines)",
        "size(words) AS n_words",
        "length(concat_ws('', words)) AS word_chars",
        "size(lines) AS n_lines",
        "size(lines) - size(array_distinct(lines)) AS n_dup_lines",
        "transform(words, word -> xxhash64(word)) AS hashes",
    )
    rows = rows.withColumn(
        "n_echoes",
        F.expr("size(filter(hashes, (hash, i) -> hash = get(hashes, i - 1)))"),
    )
    for doubling in range(REPEAT_WINDOW.bit_length() - 1):
        rows = rows.withColumn(
            "hashes", F.expr(_pair_hashes_sql("hashes", 2**doubling))
        )
    rows = rows.withColumn(
        "n_repeat_words", F.expr(_repeated_word_count_sql("hashes"))
    ).drop("hashes")
    return rows.select(
        *rows.columns[:3], *(F.col(name).cast("long") for name in rows.columns[3:])
    )


def evaluate_quality(
    docs: DataFrame, confidence: float = 0.99999, min_group: int = 30
) -> DataFrame:
    """The :func:`text_statistics` with ``doc_id``, ``base_failed``, ``distance`` and ``kept``.

    A text fails the rules if it is too short or too repetitive; it then has no distance. The others
    are kept unless their Mahalanobis distance within their language and source lies beyond the
    ``confidence`` quantile of a normal distribution. Sources with fewer than ``min_group`` different
    documents in a language are judged together. Copies count once in the estimates, so that a flood
    of one text cannot become the norm, and all get the same verdict.
    """
    failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    statistics = settle(compute_text_statistics(docs))
    rows = statistics.selectExpr(
        "*",
        f"{failed} AS base_failed",
        f"if({failed}, NULL, array({', '.join(FEATURE_STD_FLOORS)})) AS x",
        "struct(lang, source) AS origin",
    )
    points = settle(rows.filter("NOT base_failed").select("origin", "x").distinct())
    group = f"xxhash64(if(count(*) < {min_group}, to_json(array(origin.lang)), to_json(origin))) AS group"
    groups = settle(points.groupBy("origin").agg(F.expr(group)))
    points = settle(skew_join(points, groups, "origin").drop("origin"))
    estimates = settle(
        skew_join(
            groups,
            fit_robust_estimates(points, list(FEATURE_STD_FLOORS.values())),
            "group",
        )
    )
    cutoff = chi_square_quantile(confidence, len(FEATURE_STD_FLOORS)) ** 0.5
    return (
        skew_join(rows, estimates, "origin", "left")
        .withColumn(
            "distance",
            F.expr(
                f"round(sqrt(abs({squared_distance_sql(len(FEATURE_STD_FLOORS))})), 6)"
            ),
        )
        .selectExpr(
            "doc_key.doc_id",
            *statistics.columns,
            "base_failed",
            "distance",
            f"NOT base_failed AND distance <= {cutoff}D AS kept",
        )
    )


def drop_low_quality(
    docs: DataFrame, confidence: float = 0.99999, min_group: int = 30
) -> DataFrame:
    """The documents that :func:`judge_quality` keeps."""
    rejected = evaluate_quality(docs, confidence, min_group).filter("NOT kept")
    return anti_join_docs(docs, rejected.select("doc_key").distinct())
