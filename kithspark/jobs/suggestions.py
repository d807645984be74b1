"""Jobs that build the suggestion models and store them for the search bar."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithspark.filesystem import (
    fingerprint_folder,
    is_write_complete,
    read_text_file,
    write_note,
)
from kithspark.jobs.phrases import PHRASE_COUNTS_SCHEMA, count_phrases
from kithspark.operators.text import suggestions
from kithspark.operators.text.completion_trie import trie_completions
from kithspark.operators.text.frequent import frequent_phrases
from kithspark.operators.text.suggestions import COUNT_THRESHOLD, DEFAULT_TOP_K
from kithspark.plans.parallel import scale_tasks_for_rows, ensure_parallelism
from kithspark.plans.scratch import materialize, save_with_metrics
from kithspark.sinks.quarantine import BAD_LINES, set_aside
from kithspark.sinks.table import Table
from kithspark.sinks.text import require_empty_output_dir
from kithspark.sources.lines import (
    parse_count_lines,
    read_lines,
    read_tsv,
    aggregate_phrase_counts,
)

MODEL_ROWS = "lookup_key string, kind string, pos bigint, suggestion string, n bigint, score double"
# Used only for task sizing: a cell has several string columns, so it counts as this many narrow rows.
ROWS_PER_CELL = 3


def cell_table(spark: SparkSession, folder: str) -> Table:
    """Return the suggestion table, with one cell per lookup key and suggestion (last write wins).

    A suggestion that is no longer in a model keeps its cell until :func:`purge_build` deletes it.
    """
    return Table(
        spark, folder, f"{MODEL_ROWS}, build string", key=["lookup_key", "suggestion"]
    )


def read_current_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Read and materialize the suggestion table, scaling the task count to keep task size bounded."""
    table = cell_table(spark, folder)
    with scale_tasks_for_rows(spark, ROWS_PER_CELL * table.n_stored()):
        return materialize(table.read())


def _upsert(cells: DataFrame, table_folder: str, build: str) -> DataFrame:
    return cell_table(cells.sparkSession, table_folder).upsert(
        cells.withColumn("build", F.lit(build))
    )


def _read_valid_counts(
    spark: SparkSession, input_folder: str, table_folder: str, strict: bool
) -> DataFrame:
    lines = read_lines(spark, input_folder)
    set_aside(parse_count_lines(lines), table_folder, BAD_LINES, strict)
    return aggregate_phrase_counts(lines)


@contextmanager
def _build_models(counts: DataFrame, threshold: int, top: int) -> Iterator[DataFrame]:
    """Yield the rows of both models, scaling the task count to their size within the context.

    Most phrases are too rare for either model, so they are filtered out before the models scan the counts.
    """
    is_word = ~F.col("phrase").contains(" ")
    n_rows = F.sum(F.when(is_word, F.length("phrase")).otherwise(1))
    filtered_counts, metrics = save_with_metrics(
        materialize, counts.filter((F.col("n") > threshold) | is_word), n_rows=n_rows
    )
    with scale_tasks_for_rows(
        counts.sparkSession, ROWS_PER_CELL * (metrics["n_rows"] or 0)
    ):
        next_words = suggestions.to_next_word_cells(
            suggestions.build_next_word_model(filtered_counts, threshold, top)
        )
        yield suggestions.to_completion_cells(
            trie_completions(filtered_counts, top)
        ).unionByName(next_words)


def build_completions(
    spark: SparkSession,
    input_folder: str,
    table_folder: str,
    top: int = DEFAULT_TOP_K,
    strict: bool = False,
    build: str = "",
) -> DataFrame:
    """Compute the top completions per prefix from count files and upsert them into the suggestion table."""
    counts = _read_valid_counts(spark, input_folder, table_folder, strict)
    cells = suggestions.to_completion_cells(trie_completions(counts, top))
    return _upsert(cells, table_folder, build)


def build_next_words(
    spark: SparkSession,
    input_folder: str,
    table_folder: str,
    threshold: int = COUNT_THRESHOLD,
    top: int = DEFAULT_TOP_K,
    strict: bool = False,
    build: str = "",
) -> DataFrame:
    """Compute the top next words per phrase from count files and upsert them into the suggestion table."""
    counts = _read_valid_counts(spark, input_folder, table_folder, strict)
    cells = suggestions.to_next_word_cells(
        suggestions.build_next_word_model(counts, threshold, top)
    )
    return _upsert(cells, table_folder, build)


def learn_next_words(
    spark: SparkSession,
    input_folder: str,
    table_folder: str,
    threshold: int = COUNT_THRESHOLD,
    top: int = DEFAULT_TOP_K,
    build: str = "",
) -> DataFrame:
    """Upsert the top next words directly from raw text, pruning phrases that contain an infrequent subphrase."""
    counts = frequent_phrases(
        ensure_parallelism(read_lines(spark, input_folder)), threshold
    )
    cells = suggestions.to_next_word_cells(
        suggestions.build_next_word_model(counts, threshold, top)
    )
    return _upsert(cells, table_folder, build)


def publish_build(
    counts: DataFrame,
    table_folder: str,
    build: str,
    threshold: int = COUNT_THRESHOLD,
    top: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Upsert both models into the suggestion table in a single write, tagged with the build name."""
    with _build_models(counts, threshold, top) as models:
        return _upsert(suggestions.deduplicate_cells(models), table_folder, build)


def purge_build(spark: SparkSession, table_folder: str, build: str) -> DataFrame:
    """Delete a retired build's remaining cells from the suggestion table and return them."""
    table = cell_table(spark, table_folder)
    stale_cells = materialize(table.read().filter(F.col("build") == build))
    table.upsert(stale_cells.limit(0), clear=stale_cells)
    return stale_cells


def build_from_text(
    spark: SparkSession,
    input_folder: str,
    counts_folder: str,
    table_folder: str,
    threshold: int = COUNT_THRESHOLD,
    top: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Run the pipeline from raw text to count files to a table of both models, skipping completed stages.

    Completed counts are reused only if the input fingerprint matches; otherwise ``FileExistsError`` is raised.
    The models are rebuilt unless they were built from the same count files with the same settings.
    """
    fingerprint = fingerprint_folder(spark, input_folder)
    fingerprint_path = f"{counts_folder}/_source"
    if not is_write_complete(spark, counts_folder):
        require_empty_output_dir(spark, counts_folder)
        write_note(spark, fingerprint_path, fingerprint)
        count_phrases(spark, input_folder, counts_folder)
    elif read_text_file(spark, fingerprint_path) != fingerprint:
        raise FileExistsError(
            f"{counts_folder} holds the counts of other text than is in {input_folder}"
        )
    counts = read_tsv(spark, counts_folder, PHRASE_COUNTS_SCHEMA)
    table = Table(spark, table_folder, MODEL_ROWS)
    label = Table.label_for(sorted(counts.inputFiles()), threshold, top)
    if table.last_label() != label:
        with _build_models(counts, threshold, top) as models:
            table.replace(models, label)
    return table.read()
