"""Queries that build, store and evaluate the suggestion models."""

from pyspark.sql import DataFrame, SparkSession

from kithspark.jobs import suggestions as jobs
from kithspark.jobs.models import fit_mixture_weights
from kithspark.operators.text import (
    evaluation,
    language_models,
    suggestions,
    word_vectors,
)
from kithspark.operators.text.phrases import in_portions, ngram_counts
from kithspark.plans.parallel import scale_tasks_for_rows
from kithspark.plans.scratch import materialize, new_scratch_path
from kithspark.queries import inputs
from kithspark.queries.inputs import (
    CORPUS_COUNTS_SQL,
    STORED_COUNTS_SQL,
    STORED_MODELS_SQL,
    models_sql,
    words_sql,
)
from kithspark.sinks.table import save_table
from kithspark.sources.tables import load


def prefix_completion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the top five completions for each prefix from the count files."""
    count_files = inputs.export_text_files(spark, data_dir, "phrase_count_lines")
    model = jobs.build_completions(
        spark, count_files, new_scratch_path(spark, "suggestions")
    )
    return model.selectExpr("lookup_key AS prefix", "pos", "suggestion", "n")


PREFIX_COMPLETION_JOB_SQL = f"WITH {STORED_MODELS_SQL} SELECT * FROM completions"


def next_word_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the five most probable next words for each phrase from the count files."""
    count_files = inputs.export_text_files(spark, data_dir, "phrase_count_lines")
    model = jobs.build_next_words(
        spark, count_files, new_scratch_path(spark, "suggestions")
    )
    return model.selectExpr(
        "lookup_key AS context", "pos", "suggestion", "n", "score AS probability"
    )


NEXT_WORD_JOB_SQL = f"WITH {STORED_MODELS_SQL} SELECT * FROM next_words"


def next_words_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the next-word model directly from the corpus, without counting rare n-grams."""
    corpus_files = inputs.export_text_files(spark, data_dir, "corpus_lines")
    model = jobs.learn_next_words(
        spark, corpus_files, new_scratch_path(spark, "suggestions")
    )
    return model.selectExpr(
        "lookup_key AS context", "pos", "suggestion", "n", "score AS probability"
    )


NEXT_WORDS_FROM_TEXT_SQL = (
    f"WITH {CORPUS_COUNTS_SQL}, {models_sql('corpus_counts')} SELECT * FROM next_words"
)


def suggestion_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write count files from the raw corpus, then build both models from them into one table."""
    corpus_files = inputs.export_text_files(spark, data_dir, "corpus_lines")
    output_dir = new_scratch_path(spark, "suggestion_build")
    return jobs.build_from_text(
        spark, corpus_files, f"{output_dir}/counts", f"{output_dir}/models"
    )


SUGGESTION_BUILD_JOB_SQL = (
    f"WITH {CORPUS_COUNTS_SQL}, {models_sql('corpus_counts')} SELECT * FROM models"
)


def _write_two_suggestion_builds(spark: SparkSession, data_dir: str) -> str:
    output_dir = new_scratch_path(spark, "suggestions")
    with scale_tasks_for_rows(
        spark, load(spark, data_dir, "phrase_count_lines").count()
    ):
        jobs.publish_build(inputs.counts(spark, data_dir), output_dir, "old")
    with in_portions(inputs.load_corpus(spark, data_dir)) as lines:
        jobs.publish_build(ngram_counts(lines), output_dir, "new")
    return output_dir


def suggestion_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a build from the corpus over one from the stored counts, using last-write-wins per cell."""
    current_cells = jobs.read_current_cells(
        spark, _write_two_suggestion_builds(spark, data_dir)
    )
    return current_cells.select("lookup_key", "suggestion", "build", "kind", "score")


SUGGESTION_TABLE_UPSERT_SQL = f"""
    SELECT lookup_key, suggestion, build, kind, score
    FROM (
        SELECT *, 'old' AS build FROM (WITH {STORED_MODELS_SQL} FROM models)
        UNION ALL
        SELECT *, 'new' FROM ({SUGGESTION_BUILD_JOB_SQL})
    )
    QUALIFY 1 = row_number() OVER (
        PARTITION BY lookup_key, suggestion ORDER BY build = 'old', kind = 'prefix'
    )"""


def stale_suggestion_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete and return the old build's cells that remain in the suggestion table after a new build."""
    stale_cells = jobs.purge_build(
        spark, _write_two_suggestion_builds(spark, data_dir), "old"
    )
    return stale_cells.select("lookup_key", "suggestion", "kind", "score")


STALE_SUGGESTION_PURGE_SQL = f"""
    SELECT * EXCLUDE (build) FROM ({SUGGESTION_TABLE_UPSERT_SQL}) WHERE build = 'old'"""


def suggestion_rows_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both models in wide serving format: one row per key, one string cell per suggested word."""
    wide_rows = suggestions.to_wide_rows(
        suggestions.build_suggestion_models(inputs.counts(spark, data_dir))
    )
    return save_table(wide_rows, new_scratch_path(spark, "serving_rows"))


SUGGESTION_ROWS_WIDE_SQL = rf"""
    WITH {STORED_MODELS_SQL},
    cells AS (
        SELECT *, trim(replace(split_part(score::VARCHAR, 'e', 1), '.', ''), '0') AS digits,
               split_part(printf('%.15e', score), 'e', 2)::INT AS exponent
        FROM models QUALIFY row_number() OVER (PARTITION BY lookup_key, suggestion ORDER BY kind) = 1
    ),
    texts AS (
        SELECT lookup_key, suggestion,
               CASE WHEN kind = 'prefix' THEN n::VARCHAR
                    WHEN score >= 0.001 THEN score::VARCHAR
                    ELSE concat(digits[1], '.', coalesce(nullif(digits[2:], ''), '0'), 'E', exponent)
               END AS text
        FROM cells
    )
    SELECT lookup_key, map_from_entries(list((suggestion, text) ORDER BY suggestion)) AS f1,
           count(*) AS n_cells
    FROM texts GROUP BY lookup_key"""


def phrase_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend each known context by up to five words, greedily appending the most probable next word."""
    return suggestions.extend_phrases(
        materialize(suggestions.build_next_word_model(inputs.counts(spark, data_dir)))
    )


PHRASE_EXTENSION_SQL = f"""
    WITH RECURSIVE {STORED_MODELS_SQL},
    best AS (FROM next_words WHERE pos = 1),
    texts AS (
        SELECT context, context AS completion, 0::BIGINT AS n_added, 1::DOUBLE AS probability FROM best
        UNION ALL
        SELECT t.context, t.completion || ' ' || b.suggestion, t.n_added + 1, t.probability * b.probability
        FROM texts t, generate_series(1, 4) AS lengths(size), best b
        WHERE t.n_added < 5 AND b.context = array_to_string(string_split(t.completion, ' ')[-size:], ' ')
        QUALIFY row_number() OVER (PARTITION BY t.context ORDER BY size DESC) = 1
    )
    SELECT * FROM texts QUALIFY n_added = max(n_added) OVER (PARTITION BY context)"""


def next_word_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the accuracy of the next-word model built from the stored counts against the corpus."""
    model = materialize(
        suggestions.build_next_word_model(inputs.counts(spark, data_dir))
    )
    return evaluation.evaluate_prediction_accuracy(
        model, inputs.load_corpus(spark, data_dir)
    )


NEXT_WORD_ACCURACY_SQL = f"""
    WITH {STORED_MODELS_SQL},
    cases AS (
        SELECT line_id, place, words[place] AS word, words[greatest(place - 4, 1):place - 1] AS history
        FROM (
            SELECT *, unnest(generate_series(2, len(words))) AS place
            FROM (SELECT line_id, {words_sql("line")} AS words FROM corpus_lines)
        )
    ),
    longest AS (
        SELECT line_id, place, size, context
        FROM cases, generate_series(1, 4) AS lengths(size), (SELECT DISTINCT context FROM next_words)
        WHERE size <= len(history) AND context = array_to_string(history[-size:], ' ')
        QUALIFY size = max(size) OVER (PARTITION BY line_id, place)
    )
    SELECT coalesce(size, 0) AS context_words, count(*) AS n_cases, count(*) FILTER (pos = 1) AS hits_first,
           count(pos) AS hits_any, avg(coalesce(1 / pos, 0)) AS mean_reciprocal_rank
    FROM cases LEFT JOIN longest USING (line_id, place)
    LEFT JOIN next_words m ON m.context = longest.context AND m.suggestion = word
    GROUP BY ALL"""


def keystroke_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure keystroke savings on the corpus by word length, using completions from the stored counts."""
    completions = suggestions.prefix_completions(inputs.counts(spark, data_dir))
    return evaluation.evaluate_keystroke_savings(
        completions, inputs.load_corpus(spark, data_dir)
    )


KEYSTROKE_SAVINGS_SQL = f"""
    WITH {STORED_MODELS_SQL},
    offered AS (SELECT suggestion AS word, min(length(prefix)) AS typed FROM completions GROUP BY ALL)
    SELECT length(word) AS word_length, count(*) AS n_words, count(typed) AS n_completed,
           coalesce(sum(length(word) - typed), 0)::BIGINT AS saved, saved / sum(length(word)) AS saved_share
    FROM (SELECT unnest({words_sql("line")}) AS word FROM corpus_lines) LEFT JOIN offered USING (word)
    GROUP BY word_length"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trade-off between next-word table size and text coverage for each count threshold."""
    return evaluation.sweep_thresholds(inputs.counts(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
    WITH {STORED_COUNTS_SQL},
    grid AS (FROM unnest([0, 1, 2, 5, 10, 20, 50]::BIGINT[]) AS a(threshold), range(2, 6) AS b(n_words)),
    contexts AS (
        SELECT threshold, n_words, count(*) FILTER (n > threshold) AS phrases,
               sum(if(n > threshold, n, 0)) AS kept, sum(n) AS total
        FROM grid LEFT JOIN counts ON n_words = len(string_split(phrase, ' '))
        GROUP BY threshold, n_words, regexp_replace(phrase, ' [^ ]+$', '')
    )
    SELECT threshold, n_words, sum(phrases)::BIGINT AS n_phrases, count(*) FILTER (phrases > 0) AS n_contexts,
           sum(least(phrases, 5))::BIGINT AS n_cells, sum(kept) / nullif(sum(total), 0) AS kept_share
    FROM contexts GROUP BY ALL"""


def smoothed_next_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Kneser-Ney bigram model on the corpus, reserving probability mass for unseen bigrams."""
    return language_models.fit_kneser_ney_bigrams(inputs.load_corpus(spark, data_dir))


SMOOTHED_NEXT_WORD_SQL = f"""
    WITH {CORPUS_COUNTS_SQL},
    pairs AS (
        SELECT split_part(phrase, ' ', 1) AS context, split_part(phrase, ' ', 2) AS word, count(*) AS n
        FROM grams WHERE n_words = 2 GROUP BY ALL
    )
    SELECT context, word, n, backoff, continuation, (n - 0.75) / total + backoff * continuation AS probability
    FROM (
        SELECT *, sum(n) OVER (PARTITION BY context) AS total,
               0.75 * count(*) OVER (PARTITION BY context) / total AS backoff,
               count(*) OVER (PARTITION BY word) / count(*) OVER () AS continuation
        FROM pairs
    )"""


def interpolated_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the interpolation weights with which models from the stored counts best predict the corpus."""
    counts = inputs.counts(spark, data_dir)
    corpus = inputs.load_corpus(spark, data_dir)
    return fit_mixture_weights(
        counts, corpus, new_scratch_path(spark, "mixture_weights")
    )


def related_word_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train word vectors on the corpus and return the five most similar words for each word."""
    return word_vectors.find_similar_words(
        word_vectors.word_vectors(inputs.load_corpus(spark, data_dir))
    )
