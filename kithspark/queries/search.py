"""Autocomplete and search queries for search bar inputs."""

from pyspark.sql import DataFrame, SparkSession

from kithspark.jobs.search_bar import upsert_input_suggestions, publish_keyed_models
from kithspark.jobs.upkeep import index_posts
from kithspark.operators.graph.degrees import in_degrees
from kithspark.operators.graph.edges import distinct_edges
from kithspark.operators.text import search, suggestions
from kithspark.operators.text.post_search import search_posts
from kithspark.plans.scratch import materialize, new_scratch_path
from kithspark.queries import inputs
from kithspark.queries.inputs import (
    DOCUMENTS_SQL,
    EDGES_SQL,
    STORED_COUNTS_SQL,
    STORED_MODELS_SQL,
    words_sql,
)
from kithspark.sources.documents import extract_post_texts
from kithspark.sources.tables import load

_TYPED_SQL = f"""
    typed AS (
        SELECT input_id, user_id, {words_sql("typed_text")} AS words, typed_text NOT LIKE '% ' AS mid_word
        FROM typed_inputs
    )"""


def search_bar_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest prefix completions for each input, or next words if the input ends with a space."""
    models = materialize(
        suggestions.build_suggestion_models(inputs.counts(spark, data_dir))
    )
    return search.suggest(load(spark, data_dir, "typed_inputs"), models)


SEARCH_BAR_SUGGESTIONS_SQL = f"""
    WITH {STORED_MODELS_SQL}, {_TYPED_SQL},
    asked AS (
        SELECT input_id, size, if(mid_word, 'prefix', 'next') AS kind,
               array_to_string(words[-size:], ' ') AS lookup_key
        FROM typed, generate_series(1, 4) AS lengths(size)
        WHERE size <= len(words) AND (size = 1 OR NOT mid_word)
    ),
    answers AS (
        SELECT * FROM asked JOIN models USING (kind, lookup_key)
        QUALIFY size = max(size) OVER (PARTITION BY input_id)
    )
    SELECT input_id, coalesce(pos, 0) AS pos, kind, lookup_key, suggestion, score
    FROM typed LEFT JOIN answers USING (input_id)"""


def keyed_search_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the completion and next-word models by lookup key, and read only the keys each input needs."""
    models_dir = new_scratch_path(spark, "keyed")
    typed_inputs = load(spark, data_dir, "typed_inputs")
    publish_keyed_models(
        suggestions.build_suggestion_models(inputs.counts(spark, data_dir)), models_dir
    )
    return upsert_input_suggestions(
        typed_inputs, models_dir, new_scratch_path(spark, "suggested")
    )


KEYED_SEARCH_SUGGESTIONS_SQL = SEARCH_BAR_SUGGESTIONS_SQL


def unanswered_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input words with no suggestions, to identify coverage gaps for the next model build."""
    counts = materialize(inputs.counts(spark, data_dir))
    models = materialize(suggestions.build_suggestion_models(counts))
    return search.find_coverage_gaps(
        load(spark, data_dir, "typed_inputs"), models, counts
    )


UNANSWERED_SEARCHES_SQL = f"""
    WITH {STORED_COUNTS_SQL}, {_TYPED_SQL}
    SELECT if(mid_word, 'prefix', 'next') AS kind, words[-1] AS last_word,
           CASE WHEN phrase IS NULL THEN 'unknown_word' WHEN mid_word THEN 'complete_word'
                ELSE 'no_continuation' END AS reason,
           count(*) AS n_inputs, count(DISTINCT user_id) AS n_users
    FROM typed LEFT JOIN counts ON phrase = words[-1]
    WHERE len(words) > 0 AND input_id IN (SELECT input_id FROM ({SEARCH_BAR_SUGGESTIONS_SQL}) WHERE pos = 0)
    GROUP BY ALL"""


def context_word_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete each partial word using bigram counts, with the preceding word as context."""
    return search.complete_in_context(
        load(spark, data_dir, "typed_inputs"), inputs.counts(spark, data_dir)
    )


CONTEXT_WORD_COMPLETION_SQL = f"""
    WITH {STORED_COUNTS_SQL}, {_TYPED_SQL}
    SELECT input_id, row_number() OVER (PARTITION BY input_id ORDER BY n DESC, pair[2]) AS pos,
           pair[2] AS suggestion, n
    FROM typed JOIN (SELECT string_split(phrase, ' ') AS pair, n FROM counts) ON pair[1] = words[-2]
    WHERE mid_word AND len(pair) = 2 AND n > 2 AND starts_with(pair[2], words[-1]) AND pair[2] <> words[-1]
    QUALIFY pos <= 5"""


def typo_tolerant_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fuzzy completions, at edit distance 1, for prefixes that match no known word."""
    return search.complete_fuzzy(
        load(spark, data_dir, "typed_inputs"), inputs.counts(spark, data_dir)
    )


TYPO_TOLERANT_COMPLETION_SQL = f"""
    WITH {STORED_COUNTS_SQL}, {_TYPED_SQL},
    known AS (SELECT phrase AS suggestion, n FROM counts WHERE phrase NOT LIKE '% %'),
    fragments AS (
        SELECT DISTINCT words[-1] AS fragment FROM typed
        WHERE mid_word AND length(words[-1]) >= 3
          AND NOT EXISTS (FROM known WHERE starts_with(suggestion, words[-1]))
    ),
    patterns AS (
        SELECT fragment, unnest([
            fragment[:cut] || '_' || fragment[cut + 1:],
            fragment[:cut] || '_' || fragment[cut + 2:],
            fragment[:cut] || fragment[cut + 2:]
        ]) || '%' AS pattern
        FROM (SELECT fragment, unnest(range(length(fragment))) AS cut FROM fragments)
    )
    SELECT fragment, row_number() OVER (PARTITION BY fragment ORDER BY n DESC, suggestion) AS pos,
           suggestion, n
    FROM (SELECT DISTINCT fragment, suggestion, n FROM patterns JOIN known ON suggestion LIKE pattern)
    QUALIFY pos <= 5"""


def personal_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete a signed-in user's input, ranking words from their own posts above global completions."""
    return search.complete_personalized(
        load(spark, data_dir, "typed_inputs"),
        extract_post_texts(load(spark, data_dir, "posts"), "uid"),
        suggestions.prefix_completions(inputs.counts(spark, data_dir)),
    )


PERSONAL_COMPLETIONS_SQL = f"""
    WITH {STORED_MODELS_SQL}, {_TYPED_SQL}, {DOCUMENTS_SQL},
    asked AS (SELECT input_id, user_id, words[-1] AS prefix FROM typed WHERE mid_word AND user_id NOTNULL),
    own AS (
        SELECT input_id, suggestion, count(*) AS n
        FROM asked
        JOIN (SELECT uid, unnest({words_sql("line")}) AS suggestion FROM post_lines) ON uid = user_id
        WHERE starts_with(suggestion, prefix) AND suggestion <> prefix GROUP BY ALL
    ),
    general AS (SELECT input_id, suggestion, pos AS general_pos FROM asked JOIN completions USING (prefix))
    SELECT input_id,
           row_number() OVER (
               PARTITION BY input_id ORDER BY n DESC NULLS LAST, general_pos NULLS LAST, suggestion
           ) AS pos,
           suggestion, coalesce(n, 0) AS own_n, general_pos
    FROM own FULL JOIN general USING (input_id, suggestion) QUALIFY pos <= 5"""


def people_search_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the five most followed users for every prefix of each name token."""
    follower_counts = in_degrees(distinct_edges(load(spark, data_dir, "follow_edges")))
    return search.complete_user_names(
        load(spark, data_dir, "accounts"), follower_counts
    )


PEOPLE_SEARCH_COMPLETIONS_SQL = f"""
    WITH {EDGES_SQL},
    parts AS (
        SELECT *, unnest(string_split(lower(replace(name, chr(304), 'i' || chr(775))), ' ')) AS part
        FROM (SELECT user_id, min(user_name) AS name FROM accounts GROUP BY user_id)
    ),
    candidates AS (
        SELECT DISTINCT unnest([part[1:size] FOR size IN generate_series(1, length(part))]) AS prefix,
               user_id, name, coalesce(followers, 0) AS followers
        FROM parts LEFT JOIN followed USING (user_id)
    )
    SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY followers DESC, user_id) AS pos,
           user_id, name, followers
    FROM candidates QUALIFY pos <= 5"""


def post_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index of posts and return the ten latest that match all terms of each input."""
    index = index_posts(
        load(spark, data_dir, "posts"), new_scratch_path(spark, "post_index")
    )
    return search_posts(load(spark, data_dir, "typed_inputs"), index)


POST_SEARCH_JOB_SQL = f"""
    WITH {DOCUMENTS_SQL}, {_TYPED_SQL},
    post_words AS (SELECT DISTINCT pid, uid, posted, unnest({words_sql("line")}) AS word FROM post_lines),
    wanted AS (
        SELECT *, unnest(words) AS typed_word, generate_subscripts(words, 1) AS place FROM typed
    ),
    matches AS (
        SELECT input_id, pid, uid, posted
        FROM wanted JOIN post_words ON word[1] = typed_word[1]
        WHERE word = typed_word OR mid_word AND place = len(words) AND starts_with(word, typed_word)
        GROUP BY ALL HAVING count(DISTINCT place) = max(len(words))
    )
    SELECT input_id, row_number() OVER (PARTITION BY input_id ORDER BY posted DESC NULLS LAST, pid) AS pos,
           pid, uid, posted
    FROM matches QUALIFY pos <= 10"""
