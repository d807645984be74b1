"""Shared query inputs derived from a data directory, and their SQL equivalents.

Each SQL constant here is a list of common table expressions, to be placed after ``WITH``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kithspark.plans.parallel import ensure_parallelism
from kithspark.plans.scratch import new_scratch_path
from kithspark.sinks.text import write_tsv
from kithspark.sources.lines import aggregate_phrase_counts
from kithspark.sources.tables import load

# Default cutoff between historical and new data for the backtests and the rank refresh.
CUTOFF = datetime(2025, 6, 1)


def load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus lines with enough partitions to use all cores."""
    return ensure_parallelism(load(spark, data_dir, "corpus_lines"))


def counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and aggregate the stored phrase counts."""
    return aggregate_phrase_counts(load(spark, data_dir, "phrase_count_lines"))


def export_text_files(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Write a table's lines, unchanged, as text files in a scratch directory and return its path."""
    output_dir = new_scratch_path(spark, table_name)
    write_tsv(load(spark, data_dir, table_name).select("line"), output_dir)
    return output_dir


def words_sql(text_expr: str) -> str:
    """Return SQL that tokenizes text into a list of words. DuckDB's ``lower`` drops the dot of U+0130."""
    lowercased = f"lower(replace({text_expr}, chr(304), 'i' || chr(775)))"
    without_tags = f"regexp_replace(regexp_replace({lowercased}, '<ref[^>]*>', ' ', 'g'), '</ref[^>]*>', ' ', 'g')"
    url_pattern = "(https?|ftp)://[-a-z0-9+&@#/%?=~_|!:,.;]*[-a-z0-9+&@#/%=~_|]"
    return f"regexp_extract_all(regexp_replace({without_tags}, '{url_pattern}', ' ', 'g'), '[a-z]+(''[a-z]+)*')"


def ngrams_sql(lines_table: str) -> str:
    """Return SQL that explodes ``line`` into n-grams (``phrase``, ``n_words``), keeping the other columns."""
    return f"""
        SELECT * EXCLUDE (line, words, first, rest), array_to_string(rest[1:n_words], ' ') AS phrase
        FROM (
            SELECT *, words[first:first + 4] AS rest
            FROM (
                SELECT *, unnest(generate_series(1, len(words))) AS first
                FROM (SELECT *, {words_sql("line")} AS words FROM {lines_table})
            )
        ), generate_series(1, 5) AS lengths(n_words)
        WHERE n_words <= len(rest)"""


def models_sql(counts_table: str) -> str:
    """Return CTEs that build ``completions``, ``next_words`` and their union ``models`` from phrase counts."""
    return f"""
    completions AS (
        SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY n DESC, phrase) AS pos,
               phrase AS suggestion, n
        FROM (
            SELECT *, unnest([phrase[1:size] FOR size IN range(1, length(phrase))]) AS prefix
            FROM {counts_table} WHERE phrase NOT LIKE '% %'
        )
        QUALIFY pos <= 5
    ),
    next_words AS (
        SELECT context, row_number() OVER (PARTITION BY context ORDER BY n DESC, suggestion) AS pos,
               suggestion, n, n / sum(n) OVER (PARTITION BY context) AS probability
        FROM (
            SELECT regexp_replace(phrase, ' [^ ]+$', '') AS context,
                   string_split(phrase, ' ')[-1] AS suggestion, n
            FROM {counts_table} WHERE phrase LIKE '% %' AND n > 2
        )
        QUALIFY pos <= 5
    ),
    models AS (
        SELECT prefix AS lookup_key, 'prefix' AS kind, pos, suggestion, n, n::DOUBLE AS score FROM completions
        UNION ALL
        SELECT context, 'next', pos, suggestion, n, probability FROM next_words
    )"""


def latest_cells_sql(table: str) -> str:
    """Return SQL for the latest version of each cell; ``text`` is null if deleted or not valid UTF-8."""
    return f"""
        SELECT row_key, qualifier, try(decode(cell_value)) AS text, written_at
        FROM {table} WHERE col_family = 'data'
        QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY written_at DESC) = 1"""


def row_states_sql(table: str, qualifier_a: str, qualifier_b: str) -> str:
    """Return SQL for two qualifiers' decoded values, ``a`` and ``b``, as of each write to a cell table row."""

    def value_as_of_sql(qualifier: str) -> str:
        return f"""(
            SELECT try(decode(cell_value)) FROM {table} c
            WHERE c.row_key = m.row_key AND c.written_at <= m.written_at
              AND col_family = 'data' AND qualifier = '{qualifier}'
            ORDER BY c.written_at DESC LIMIT 1)"""

    return f"""
        SELECT row_key, written_at, {value_as_of_sql(qualifier_a)} AS a, {value_as_of_sql(qualifier_b)} AS b
        FROM (SELECT DISTINCT row_key, written_at FROM {table}) m"""


def candidates_sql(edges_table: str) -> str:
    """Return SQL for the friends of friends that each user does not follow, with ``paths`` and ``n_via`` counts."""
    return f"""
        SELECT a.follower AS user_id, b.followee AS candidate, count(*) AS paths,
               count(DISTINCT a.followee) AS n_via
        FROM {edges_table} a JOIN {edges_table} b ON a.followee = b.follower
        WHERE a.follower <> b.followee
          AND NOT EXISTS (FROM {edges_table} c WHERE c.follower = a.follower AND c.followee = b.followee)
        GROUP BY ALL"""


CORPUS_COUNTS_SQL = f"""
    grams AS ({ngrams_sql("corpus_lines")}),
    corpus_counts AS (SELECT phrase, count(*) AS n FROM grams GROUP BY phrase)"""

STORED_COUNTS_SQL = """
    counts AS (
        SELECT fields[1] AS phrase, sum(try_cast(fields[2] AS BIGINT))::BIGINT AS n
        FROM (SELECT string_split(line, chr(9)) AS fields FROM phrase_count_lines)
        WHERE regexp_full_match(fields[1], '[^ ]+( [^ ]+)*') AND regexp_full_match(fields[2], '[0-9]{1,12}')
        GROUP BY phrase
    )"""

STORED_MODELS_SQL = f"{STORED_COUNTS_SQL}, {models_sql('counts')}"

TEXT_EDGES_SQL = """
    good_lines AS (
        SELECT line, split_part(line, chr(9), 1) AS follower, split_part(line, chr(9), 2) AS followee
        FROM edge_lines WHERE follower <> '' AND followee <> ''
    ),
    edges AS (SELECT DISTINCT follower, followee FROM good_lines)"""

EDGES_SQL = """
    follows AS (FROM follow_edges WHERE follower IS NOT NULL AND followee IS NOT NULL),
    edges AS (SELECT DISTINCT follower, followee FROM follows),
    links AS (FROM edges WHERE follower <> followee),
    followed AS (SELECT followee AS user_id, count(*) AS followers FROM edges GROUP BY ALL),
    users AS (
        SELECT user_id, coalesce(followers, 0) AS followers
        FROM (SELECT follower AS user_id FROM edges UNION SELECT followee FROM edges)
        LEFT JOIN followed USING (user_id)
    )"""

PROFILES_SQL = """
    profiles AS (
        SELECT user_id, user_name AS name, url AS profile FROM accounts
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY user_name NULLS LAST, url NULLS LAST) = 1
    )"""

STORED_EDGES_SQL = f"""
    edge_cells AS ({latest_cells_sql("follow_cells")}),
    stored_edges AS (
        SELECT row_key, a.text AS follower, b.text AS followee,
               greatest(a.written_at, b.written_at) AS written_at
        FROM edge_cells a JOIN edge_cells b USING (row_key)
        WHERE a.qualifier = 'follower' AND b.qualifier = 'followee'
          AND a.text IS NOT NULL AND b.text IS NOT NULL
    )"""

STORED_PROFILES_SQL = f"""
    stored_profiles AS (
        SELECT row_key, max(text) FILTER (qualifier = 'name') AS name,
               max(text) FILTER (qualifier = 'url') AS profile, max(written_at) AS updated_at
        FROM ({latest_cells_sql("profile_cells")}) WHERE qualifier IN ('name', 'url')
        GROUP BY row_key HAVING count(text) > 0
    )"""

LOGINS_SQL = """
    logins AS (
        SELECT req_id, id_param, requested_at, user_id IS NOT NULL AS matched,
               if(matched, user_name, 'Unauthorized') AS name, if(matched, url, '#') AS profile
        FROM site_requests LEFT JOIN accounts ON user_id::VARCHAR = id_param AND passwd = pwd_param
        WHERE route = 'login'
        QUALIFY row_number() OVER (PARTITION BY req_id ORDER BY user_name NULLS LAST, url NULLS LAST) = 1
    )"""

DOCUMENTS_SQL = r"""
    whole_posts AS (
        SELECT pid, uid, posted,
               if(json_type(body, '$.content') = 'VARCHAR', body ->> '$.content', NULL) AS content,
               if(json_type(body, '$.image') = 'VARCHAR', body ->> '$.image', NULL) AS image,
               coalesce(json_array_length(body, '$.comments'), 0)::BIGINT AS n_comments
        FROM (SELECT DISTINCT pid, uid, posted, try_cast(doc AS JSON) AS body FROM posts)
        WHERE json_type(body) = 'OBJECT'
    ),
    post_lines AS (
        SELECT pid, uid, posted, unnest(string_split_regex(content, '[\r\n]')) AS line FROM whole_posts
    )"""


COMMENTS_SQL = """
    commented AS (
        SELECT pid, uid,
               [if(json_type(item, '$.uid') LIKE '%BIGINT', try_cast(item ->> '$.uid' AS BIGINT), NULL)
                FOR item IN json_extract(body, '$.comments[*]') IF json_type(item) = 'OBJECT'] AS commenters
        FROM (SELECT pid, uid, try_cast(doc AS JSON) AS body FROM posts)
        WHERE json_type(body) = 'OBJECT'
    )"""
