"""Jobs that compute, validate and incrementally update phrase counts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithspark.operators.text.frequent import find_recurring_phrases
from kithspark.operators.text.phrases import MAX_WORDS, in_portions, ngrams
from kithspark.operators.text.suffix_counts import counts_from_suffixes
from kithspark.operators.text.suggestions import COUNT_THRESHOLD
from kithspark.plans.parallel import ensure_parallelism, estimate_task_count
from kithspark.plans.scratch import materialize, save_with_metrics
from kithspark.plans.skew import skew_join
from kithspark.sinks.quarantine import BAD_NUMBERED_LINES, set_aside
from kithspark.sinks.table import Table
from kithspark.sinks.text import require_empty_output_dir, write_tsv
from kithspark.sources.lines import (
    parse_count_lines,
    read_lines,
    read_tsv,
    filter_valid_rows,
)

PHRASE_COUNTS_SCHEMA = "phrase string, n bigint"
WHOLE_PHRASES_SCHEMA = "phrase string, n_words bigint, n bigint, maximal boolean"


def count_phrases(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """Count the phrases in a folder of raw text and write the phrases and counts as TSV."""
    require_empty_output_dir(spark, output_folder)
    write_tsv(
        counts_from_suffixes(
            ensure_parallelism(read_lines(spark, input_folder)), max_words
        ),
        output_folder,
    )
    return read_tsv(spark, output_folder, PHRASE_COUNTS_SCHEMA)


def store_recurring_phrases(
    lines: DataFrame, table_folder: str, threshold: int = COUNT_THRESHOLD
) -> DataFrame:
    """Overwrite the table of recurring phrases, of any length, that the search bar can suggest."""
    return Table(lines.sparkSession, table_folder, WHOLE_PHRASES_SCHEMA).replace(
        find_recurring_phrases(lines, threshold)
    )


def validate_count_lines(
    lines: DataFrame, output_folder: str, strict: bool = False
) -> DataFrame:
    """Quarantine invalid count lines and return the line count and first line ID per file and ``status``."""
    parsed = parse_count_lines(lines)
    set_aside(parsed, output_folder, BAD_NUMBERED_LINES, strict)
    return parsed.groupBy("file_name", F.expr("nvl(fault, 'ok') AS status")).agg(
        F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id")
    )


class PhraseCountStore:
    """Incremental phrase counts that ingest each file exactly once.

    Each merge appends the counts for its files, and reads aggregate them. Processed file names are
    tracked in the same table and committed atomically with the counts, so a failure cannot leave a
    file counted but unrecorded, or vice versa. Input DataFrames have ``file_name`` and ``line`` columns
    and must contain complete files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = Table(
            spark, folder, "kind string, name string, old_n bigint, new_n bigint"
        )

    def load_counts(self, lines: DataFrame) -> None:
        """Ingest count files, adding their counts to ``old_n``."""

        def parse_counts(new_lines: DataFrame) -> DataFrame:
            return filter_valid_rows(parse_count_lines(new_lines)).selectExpr(
                "phrase", "n AS old_n", "0 AS new_n"
            )

        self._add(lines, "count_file", parse_counts)

    def merge_text(self, lines: DataFrame) -> None:
        """Ingest text files, adding their phrase counts to ``new_n``."""

        def extract_ngrams(new_lines: DataFrame) -> DataFrame:
            return ngrams(new_lines).selectExpr("*", "0 AS old_n", "1 AS new_n")

        with in_portions(lines) as chunks:
            self._add(chunks, "text_file", extract_ngrams)

    def read(self) -> DataFrame:
        """Return ``old_n``, ``new_n`` and their sum ``n`` for each ``phrase``."""
        rows = self._table.read()
        phrases = rows.filter("kind = 'phrase'").withColumnRenamed("name", "phrase")
        # A phrase has one row per merge, so map-side aggregation would use memory without reducing the shuffle.
        phrases = phrases.repartition(
            estimate_task_count(rows.sparkSession, rows.count()), "phrase"
        )
        return _totals(phrases).withColumn("n", F.expr("old_n + new_n"))

    def _add(
        self, lines: DataFrame, kind: str, count_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        processed_files = (
            self._table.read()
            .filter(F.col("kind") == kind)
            .selectExpr("name AS file_name")
        )
        # Materialize the file names for accurate size statistics, so the join can avoid shuffling the lines.
        new_files = (
            lines.select("file_name")
            .distinct()
            .join(processed_files, "file_name", "left_anti")
        )
        new_files, metrics = save_with_metrics(materialize, new_files, n=F.count("*"))
        if metrics["n"]:
            counts = _totals(
                count_fn(skew_join(lines, new_files, "file_name", "left_semi"))
            )
            rows = counts.selectExpr("'phrase'", "*").union(
                new_files.selectExpr(f"'{kind}'", "*", "0", "0")
            )
            self._table.append(rows.toDF(*self._table.schema.names))


def _totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("phrase").agg(
        F.sum("old_n").alias("old_n"), F.sum("new_n").alias("new_n")
    )
