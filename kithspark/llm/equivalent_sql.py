"""Reference implementations of some built-in reports in DuckDB SQL, not optimized for scale."""

import string

_LOWERCASE_TEXT_SQL = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(table: str, text_expr: str, pattern: str) -> str:
    words_expr = f"coalesce(regexp_extract_all({text_expr}, '{pattern}'), [])"
    return f"SELECT COLUMNS('^(doc|item)_id$'), {words_expr} AS words FROM {table}"


def _windows_sql(from_clause: str, length: str) -> str:
    """Build a query for each sliding window of ``length`` words (``passage``) and its positions (``places``)."""
    return f"""
        SELECT * EXCLUDE (words), range(first, first + size) AS places,
               array_to_string(words[first:first + size - 1], ' ') AS passage
        FROM (SELECT *, {length} AS size, unnest(range(1, len(words) - size + 2)) AS first FROM {from_clause})
        WHERE size > 0"""


NEAR_DUPLICATE_CLASSES_SQL = f"""
    WITH RECURSIVE texts AS ({_words("documents", _LOWERCASE_TEXT_SQL, _NON_WHITESPACE_PATTERN)}),
    shingles AS (SELECT DISTINCT doc_id, passage FROM ({_windows_sql("texts", "least(4, len(words))")})),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (passage)
        GROUP BY ALL HAVING 100 * count(*) >= 85 * (max(a.size + b.size) - count(*))
    ),
    reached AS (
        SELECT doc_id, doc_id AS origin FROM documents
        UNION SELECT other, origin FROM reached JOIN links USING (doc_id)
    )
    SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
           min(origin) AS component_id
    FROM reached r GROUP BY doc_id"""

DEDUPLICATED_PASSAGES_SQL = f"""
    WITH texts AS ({_words("documents", "text", _NON_WHITESPACE_PATTERN)}),
    repeats AS (
        FROM ({_windows_sql("texts", "20")})
        QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, first) > 1
    ),
    kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
        ANTI JOIN (SELECT doc_id, unnest(places) AS place FROM repeats) USING (doc_id, place)
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(text, '')) AS kept_sha256
    FROM texts LEFT JOIN kept USING (doc_id)"""

BENCHMARK_CONTAMINATION_SQL = f"""
    WITH texts AS ({_words("documents", _LOWERCASE_TEXT_SQL, _ALPHANUMERIC_PATTERN)}),
    items AS ({_words("benchmark", _LOWERCASE_TEXT_SQL, _ALPHANUMERIC_PATTERN)}),
    wanted AS (SELECT item_id, size AS length, passage FROM ({_windows_sql("items", "least(10, len(words))")})),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(places) AS place
        FROM ({_windows_sql("texts, (SELECT DISTINCT length FROM wanted)", "length")}) JOIN wanted USING (passage)
    )
    SELECT doc_id, max(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
           count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           n_hit > 0 AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""

FILTER_INTERACTIONS_SQL = f"""
    WITH RECURSIVE orders AS (
        SELECT '' AS filter_order
        UNION ALL
        SELECT filter_order || name FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS filters(name)
        WHERE NOT contains(filter_order, name)
    ),
    judged AS (
        SELECT coalesce(lang, '') AS part, quality, toxic, regexp_extract_all(text, '{_NON_WHITESPACE_PATTERN}') AS words,
               list_filter([
                   if(len(words) < 100, 'A', NULL),
                   if(100 * len(list_distinct(words)) < 80 * len(words), 'B', NULL),
                   if(100 * len(regexp_extract_all(text, '[A-Z]')) > 10 * length(text), 'C', NULL),
                   if(regexp_matches(text, '[#$%&*|]'), 'D', NULL),
                   if(doc_id > min(doc_id) OVER (PARTITION BY text), 'E', NULL)
               ], lambda name: name IS NOT NULL) AS failed
        FROM (SELECT doc_id, lang, coalesce(text, '') AS text FROM documents)
        LEFT JOIN (SELECT doc_id, quality, toxic FROM labels) USING (doc_id)
    ),
    fates AS (
        SELECT part, quality, toxic, failed, filter_order, step::INT AS step, filter_order[step] AS "filter",
               coalesce(list_min([instr(filter_order, name) FOR name IN failed]), 6) AS leaves_at
        FROM judged, (FROM orders WHERE length(filter_order) = 5), range(1, 6) AS steps(step)
    )
    SELECT part, filter_order, step, count(*) FILTER (leaves_at > step) AS kept,
           count(*) FILTER (leaves_at = step) AS removed,
           count(*) FILTER (leaves_at < step AND "filter" IN failed) AS redundant,
           count(*) FILTER (failed = ["filter"]) AS unique_fails,
           count(*) FILTER (leaves_at = step AND quality = 1) AS good_lost,
           count(*) FILTER (leaves_at = step AND toxic = 1) AS toxic_lost,
           (sum(removed) OVER (PARTITION BY part, "filter"))::BIGINT AS shapley, "filter"
    FROM fates GROUP BY part, filter_order, step, "filter"
"""

ARCHIVED_PAGES_SQL = """
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           if(payload_bytes >= 1000 AND page_id < greatest_id, 'revisit', 'response') AS record_type,
           if(record_type = 'revisit', greatest_id, NULL) AS refers_to
    FROM (
        SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS greatest_id
        FROM pages
    )"""

TOP_COLLOCATIONS_SQL = rf"""
    WITH pieces AS (
        SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
        FROM (SELECT lang, unnest(string_split_regex({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece FROM documents)
    ),
    counts AS (
        SELECT lang, passage AS phrase, size, count(*) AS f
        FROM ({_windows_sql("pieces, range(1, 5) AS sizes(length)", "length")}) GROUP BY ALL
    ),
    candidates AS (SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE size > 1 AND f >= 30),
    absorbed AS (
        SELECT short.lang, short.phrase FROM candidates short JOIN candidates long USING (lang)
        WHERE long.size > short.size AND 100 * long.f >= 80 * short.f
          AND contains(' ' || long.phrase || ' ', ' ' || short.phrase || ' ')
    ),
    weakest AS (
        SELECT c.lang, c.phrase, c.f AS a, head.f AS l, tail.f AS r,
               (2000000::HUGEINT * a // (l + r))::BIGINT AS score
        FROM (SELECT *, unnest(range(1, size)) AS k FROM candidates ANTI JOIN absorbed USING (lang, phrase)) c
        JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(words[:k], ' ')
        JOIN counts tail ON tail.lang = c.lang AND tail.phrase = array_to_string(words[k + 1:], ' ')
        QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
    )
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
           phrase, a, l, r, n, score
    FROM weakest JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang) USING (lang)
    QUALIFY rank <= 2000"""
