"""Detect the licence of each file in a directory tree, using only built-in Spark expressions.

A *notice* is any sentence, line or paragraph, anywhere in a file, that contains a licence keyword.
Notices are scored by the cosine similarity of sparse TF-IDF vectors over unigrams and bigrams, against the
templates that have exactly the same discriminative words. A file gets the licence of its best-matching
notice, or else inherits from the licence file in the nearest ancestor directory. A licence that is declared
but matches no template is reported as ``Unknown`` rather than guessed.
"""

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kithspark.llm.licence_templates import (
    DISCRIMINATIVE_WORDS,
    FALLBACK_LICENCE,
    TEMPLATES,
)
from kithspark.llm.storage import settle
from kithspark.plans.parallel import repartition_by_keys
from kithspark.plans.skew import skew_join

# Case-insensitive keywords that identify a notice. Every template must also contain at least one.
LICENCE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "public domain",
    "permission",
    "redistribut",
    "proprietary",
)

UNKNOWN_LICENCE = "Unknown"

_LICENCE_STATEMENT_PATTERN = r"spdx-license-identifier|licen[sc]ed under|(released|distributed|available) under.{0,80}licen"
_LICENCE_FILE_PATTERN = r"(?i)(^|/)(un)?(licen[sc]e|copying|copyright)([-_][^/.]*)?(\.(txt|md|rst|lesser))?$"
# Sentence, line and paragraph delimiters.
_PASSAGE_DELIMITERS = (r"\. |\n", r"\n", r"\n[^\p{L}\p{N}\n]*\n")


def _contains_keyword_sql(text_col: str) -> str:
    return " OR ".join(
        f"contains({text_col}, '{keyword}')" for keyword in LICENCE_KEYWORDS
    )


def _compute_term_weights(texts_df: DataFrame, key: str) -> DataFrame:
    """Return ``term``, sublinear ``tf`` and discriminative words (``decisive``) per key's lowercase ``text``."""
    words = F.regexp_extract_all(
        F.expr("replace(text, 'licence', 'license')"), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    bigrams_sql = "transform(slice(words, 2, size(words)), (word, i) -> concat(words[i], ' ', word))"
    terms_df = texts_df.select(key, words.alias("words"))
    discriminative_sql = (
        f"array_join(array_intersect(array{DISCRIMINATIVE_WORDS}, words), ' ')"
    )
    terms_df = terms_df.withColumn("decisive", F.expr(discriminative_sql))
    terms_df = terms_df.selectExpr(
        key, "decisive", f"explode(concat(words, {bigrams_sql})) AS term"
    )
    return terms_df.groupBy(key, "decisive", "term").agg(
        F.expr("1 + ln(count(*)) AS tf")
    )


def _build_template_index(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build an inverted index of each template ``term`` with its ``idf`` and L2-normalized ``postings``."""
    records = [
        {"licence": name, "text": text.lower()}
        for name, texts in templates.items()
        for text in texts
    ]
    templates_df = spark.range(1).select(
        F.posexplode(
            F.from_json(
                F.lit(json.dumps(records)),
                "array<struct<licence: string, text: string>>",
            )
        )
    )
    terms_df = _compute_term_weights(
        templates_df.selectExpr("struct(col.licence, pos) AS template", "col.text"),
        "template",
    )
    n_licences = F.size(
        F.collect_set("template.licence").over(Window.partitionBy("term"))
    )
    weight = F.col("tf") * F.col("idf")
    return (
        terms_df.withColumn("idf", 1 + F.log(len(templates) / n_licences))
        .withColumn(
            "unit",
            weight
            / F.sqrt(F.sum(weight * weight).over(Window.partitionBy("template"))),
        )
        .groupBy("term", "idf")
        .agg(
            F.collect_list(
                F.expr("struct(template, unit, decisive AS required)")
            ).alias("postings")
        )
    )


def match_notices(
    notices_df: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES
) -> DataFrame:
    """Return the best template's ``licence`` and ``cosine`` similarity for each (``notice``, ``text``) row.

    IDF is computed over the template licences, so scores do not depend on the rest of the corpus.
    Out-of-vocabulary terms get the maximum IDF. Ties are broken by licence name, and a notice whose
    discriminative words match no template is omitted.
    """
    # The index is no larger than the templates, so broadcast it to avoid shuffling the notice terms.
    index_df = F.broadcast(_build_template_index(notices_df.sparkSession, templates))
    terms_df = _compute_term_weights(
        repartition_by_keys(notices_df, "notice"), "notice"
    ).join(index_df, "term", "left")
    weight = F.col("tf") * F.coalesce("idf", F.lit(1 + math.log(len(templates))))
    best_licence = F.expr(
        "min_by(template.licence, struct(-cosine, template)) AS licence"
    )
    return (
        terms_df.withColumn(
            "own",
            weight / F.sqrt(F.sum(weight * weight).over(Window.partitionBy("notice"))),
        )
        .select("notice", "decisive", "own", F.inline("postings"))
        .filter("decisive = required")
        .groupBy("notice", "template")
        .agg(F.expr("round(sum(own * unit), 6) AS cosine"))
        .groupBy("notice")
        .agg(best_licence, F.max("cosine").alias("cosine"))
    )


def _select_best_finding(df: DataFrame, key: str, *priority_exprs: str) -> DataFrame:
    """Select the top ``finding`` per key: by ``priority_exprs``, then fallback licence last, cosine and name."""
    order_by = ", ".join(
        [
            *priority_exprs,
            f"finding.licence = '{FALLBACK_LICENCE}'",
            "-finding.cosine",
            "finding",
        ]
    )
    return df.groupBy(key).agg(
        F.expr(f"min_by(finding, struct({order_by})) AS finding")
    )


def _inherit_directory_licences(
    directories_df: DataFrame, licensed_dirs_df: DataFrame
) -> DataFrame:
    """Return the finding of each ``directory``'s nearest licensed ancestor, including the directory itself."""
    ancestors_df = directories_df.distinct().selectExpr(
        "directory", "explode(sequence(0, regexp_count(directory, '/'))) AS depth"
    )
    ancestors_df = ancestors_df.withColumn(
        "ancestor", F.expr("substring_index(directory, '/', depth + 1)")
    )
    findings_df = skew_join(
        ancestors_df,
        licensed_dirs_df.withColumnRenamed("directory", "ancestor"),
        "ancestor",
    )
    return _select_best_finding(findings_df, "directory", "-depth").withColumnRenamed(
        "finding", "inherited"
    )


def scan_licences(
    files_df: DataFrame,
    min_cosine: float = 0.6,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
) -> DataFrame:
    """Detect the licence of each (``doc_id``, ``path``, ``text``) row. Paths start with the repository name.

    Returns ``doc_id``, ``path``, ``licence``, ``cosine``, ``evidence_path`` (the file declaring the licence)
    and ``origin``: ``notice``, ``licence_file``, ``inherited``, or ``none`` (the previous three columns are null).

    A licence file or statement that matches no template yields ``Unknown``, which overrides any inherited
    licence. Null text has no notices, and a file with a null path inherits nothing. Duplicate rows are
    preserved, empty input gives an empty result, and extra columns are ignored.
    """
    passages = F.concat(
        *(F.split("text", delimiter) for delimiter in _PASSAGE_DELIMITERS)
    )
    df = (
        files_df.selectExpr("doc_id", "path", "lower(text) AS text")
        .withColumn("passages", F.when(F.expr(_contains_keyword_sql("text")), passages))
        .selectExpr(
            "doc_id",
            "path",
            f"array_distinct(filter(passages, p -> {_contains_keyword_sql('p')})) AS notices",
        )
    )
    # Directories are normalized to the form /a/b; the root is the empty string.
    normalized_path = F.regexp_replace(F.concat(F.lit("/"), "path"), r"/(\.?/)+", "/")
    df = settle(df).withColumns(
        {
            "file": F.struct("path", F.xxhash64("notices").alias("digest")),
            "directory": F.regexp_replace(normalized_path, r"/[^/]*\z", ""),
            "is_licence_file": F.coalesce(
                F.col("path").rlike(_LICENCE_FILE_PATTERN), F.lit(False)
            ),
        }
    )
    notices_df = df.selectExpr("file", "explode(notices) AS text").withColumn(
        "notice", F.unhex(F.md5("text"))
    )
    matches_df = match_notices(
        notices_df.select("notice", "text").distinct(), templates
    )
    notices_df = notices_df.withColumn(
        "is_statement", F.col("text").rlike(_LICENCE_STATEMENT_PATTERN)
    ).drop("text")
    declared_df = skew_join(
        notices_df, matches_df.filter(F.col("cosine") >= min_cosine), "notice", "left"
    )
    declared_df = declared_df.filter("is_statement OR licence IS NOT NULL").fillna(
        {"licence": UNKNOWN_LICENCE, "cosine": 0.0}
    )
    declared_df = settle(
        _select_best_finding(
            declared_df.selectExpr(
                "file", "struct(licence, cosine, file.path) AS finding"
            ),
            "file",
        )
    )
    unknown_finding_sql = f"if(is_licence_file, named_struct('licence', '{UNKNOWN_LICENCE}', 'cosine', 0D, 'path', path), NULL)"
    df = skew_join(df.drop("notices"), declared_df, "file", "left")
    df = settle(
        df.withColumn("finding", F.expr(f"nvl(finding, {unknown_finding_sql})")).drop(
            "file"
        )
    )
    inherited_df = _inherit_directory_licences(
        df.select("directory"),
        _select_best_finding(df.filter("is_licence_file"), "directory"),
    )
    return skew_join(df, inherited_df, "directory", "left").selectExpr(
        "doc_id",
        "path",
        "nvl(finding, inherited).licence AS licence",
        "nvl(finding, inherited).cosine AS cosine",
        "nvl(finding, inherited).path AS evidence_path",
        """CASE WHEN is_licence_file THEN 'licence_file' WHEN finding IS NOT NULL THEN 'notice'
            WHEN inherited IS NOT NULL THEN 'inherited' ELSE 'none' END AS origin""",
    )
