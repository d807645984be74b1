"""Queries that import the site's data stores and keep them consistent with each other."""

from pyspark.sql import DataFrame, SparkSession

from kithspark.jobs import imports, upkeep
from kithspark.jobs.crawls import CrawledGraph
from kithspark.jobs.edge_lists import import_edge_lines
from kithspark.jobs.lookups import Stores
from kithspark.operators.graph.bitmaps import bitmap_degrees
from kithspark.operators.site import activity, consistency, history, schemas
from kithspark.plans.scratch import new_scratch_path
from kithspark.queries.inputs import (
    COMMENTS_SQL,
    DOCUMENTS_SQL,
    EDGES_SQL,
    PROFILES_SQL,
    STORED_EDGES_SQL,
    STORED_PROFILES_SQL,
    row_states_sql,
)
from kithspark.sources.cells import extract_stored_edges
from kithspark.sources.tables import Source, load, table_path


def edge_list_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw edge lines into a typed, deduplicated edge table, quarantining malformed lines."""
    return import_edge_lines(
        load(spark, data_dir, "edge_lines"), new_scratch_path(spark, "edges")
    )


EDGE_LIST_IMPORT_SQL = """
    SELECT try_cast(fields[1] AS BIGINT) AS follower, try_cast(fields[2] AS BIGINT) AS followee,
           count(*) AS copies, count(DISTINCT file_name) AS n_files
    FROM (SELECT file_name, string_split(line, chr(9)) AS fields FROM edge_lines)
    WHERE regexp_full_match(fields[1], '[0-9]{1,18}') AND regexp_full_match(fields[2], '[0-9]{1,18}')
    GROUP BY ALL"""


def _build_crawled_graph(spark: SparkSession, data_dir: str) -> CrawledGraph:
    graph = CrawledGraph(spark, new_scratch_path(spark, "crawl"))
    graph.merge(load(spark, data_dir, "edge_lines"))
    return graph


_CRAWLED_SQL = """
    crawled AS (
        SELECT DISTINCT file_name, try_cast(fields[1] AS BIGINT) AS a, try_cast(fields[2] AS BIGINT) AS b
        FROM (SELECT file_name, string_split(line, chr(9)) AS fields FROM edge_lines)
        WHERE regexp_full_match(fields[1], '[0-9]{1,18}') AND regexp_full_match(fields[2], '[0-9]{1,18}')
    ),
    edges AS (SELECT a, b, min(file_name) AS since FROM crawled GROUP BY ALL),
    users AS (SELECT id, min(since) AS since FROM edges, unnest([a, b]) AS ends(id) GROUP BY id),
    friendships AS (
        SELECT x.a, x.b, greatest(x.since, y.since) AS since
        FROM edges x JOIN edges y ON x.a = y.b AND x.b = y.a WHERE x.a < x.b
    )"""


def crawl_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the edge files into a stored graph and report new follows, users and friendships per file."""
    return _build_crawled_graph(spark, data_dir).report()


CRAWL_MERGE_JOB_SQL = f"""
    WITH {_CRAWLED_SQL}
    SELECT file_name, (SELECT count(*) FROM crawled c WHERE c.file_name = f.file_name) AS file_edges,
           (SELECT count(*) FROM edges WHERE since = file_name) AS new_edges,
           (SELECT count(*) FROM users WHERE since = file_name) AS new_users,
           (SELECT count(*) FROM friendships WHERE since = file_name) AS new_friendships,
           (SELECT count(*) FROM edges WHERE since <= file_name) AS total_edges,
           (SELECT count(*) FROM users WHERE since <= file_name) AS total_users,
           (SELECT count(*) FROM friendships WHERE since <= file_name) AS total_friendships
    FROM (SELECT DISTINCT file_name FROM edge_lines) f"""


def crawl_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every crawled user's followers, followees and friends from the stored graph's bitmaps."""
    return bitmap_degrees(_build_crawled_graph(spark, data_dir).bitmaps())


CRAWL_DEGREES_SQL = f"""
    WITH {_CRAWLED_SQL}
    SELECT id AS user_id, (SELECT count(*) FROM edges WHERE b = id) AS followers,
           (SELECT count(*) FROM edges WHERE a = id) AS followees,
           (SELECT count(*) FROM (SELECT unnest([a, b]) AS one FROM friendships) WHERE one = id) AS friends
    FROM users"""


def account_snapshot_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the account table into a profile table, deduplicating by user and dropping passwords."""
    source = Source(table_path(data_dir, "accounts"))
    return imports.import_accounts(spark, source, new_scratch_path(spark, "profiles"))


ACCOUNT_SNAPSHOT_IMPORT_SQL = f"""
    WITH {PROFILES_SQL}
    SELECT user_id, name, profile, count(*) AS n_rows,
           bool_or(user_name IS DISTINCT FROM name OR url IS DISTINCT FROM profile) AS conflicting
    FROM accounts JOIN profiles USING (user_id) GROUP BY ALL"""


def edges_from_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the versioned cells of the wide-column follow store into a table of current edges."""
    return imports.import_edge_cells(
        load(spark, data_dir, "follow_cells"), new_scratch_path(spark, "edges")
    )


EDGES_FROM_CELLS_SQL = f"WITH {STORED_EDGES_SQL} SELECT * FROM stored_edges"


def post_document_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the post documents into a typed table partitioned by date, quarantining malformed ones."""
    posts = imports.import_posts(
        load(spark, data_dir, "posts"), new_scratch_path(spark, "posts")
    )
    return posts.drop("doc", "body", "posted_on")


POST_DOCUMENT_IMPORT_SQL = f"""
    WITH {DOCUMENTS_SQL}
    SELECT pid, uid, if(parsed::VARCHAR = posted AND length(posted) = 19, parsed, NULL) AS posted_at,
           content, image, n_comments
    FROM (SELECT *, try_cast(posted AS TIMESTAMP) AS parsed FROM whole_posts)"""


def _store_post_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return imports.store_documents(
        load(spark, data_dir, "posts"), new_scratch_path(spark, "documents")
    )


_BODIES_SQL = """
    bodies AS (
        SELECT pid, uid, arrived_at, if(json_type(parsed) = 'OBJECT', parsed, NULL) AS body
        FROM (SELECT DISTINCT pid, uid, arrived_at, try_cast(doc AS JSON) AS parsed FROM posts)
    )"""


def post_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the parsed post documents and report counts and first/last seen times per JSON path and type."""
    return schemas.infer_document_schema(_store_post_documents(spark, data_dir))


POST_SCHEMA_JOB_SQL = f"""
    WITH RECURSIVE {_BODIES_SQL},
    nodes AS (
        SELECT pid, arrived_at, '$' AS path, '' AS place, body AS node FROM bodies
        UNION ALL
        SELECT pid, arrived_at, n.path || if(json_type(node) = 'ARRAY', '[]', '.' || e.key),
               concat(place, ' ', e.id), coalesce(e.value, 'null')
        FROM nodes n, json_each(node) e WHERE json_type(node) IN ('ARRAY', 'OBJECT')
        QUALIFY row_number() OVER (PARTITION BY pid, place, e.key ORDER BY e.id DESC) = 1
    )
    SELECT path,
           CASE WHEN node IS NULL THEN 'broken'
                WHEN json_type(node) = 'VARCHAR' THEN 'string'
                WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(json_type(node)) END AS json_type,
           count(*) AS n_values, count(DISTINCT pid) AS n_posts,
           min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
    FROM nodes GROUP BY ALL"""


def app_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts, authors and comments per app and build, extracted by JSON path from the stored documents."""
    return activity.summarize_app_usage(_store_post_documents(spark, data_dir))


APP_USAGE_SQL = f"""
    WITH {_BODIES_SQL}
    SELECT if(json_type(body, '$.app.kind') = 'VARCHAR', body ->> '$.app.kind', NULL) AS kind,
           try_cast(if(json_type(body, '$.app.build') LIKE '%BIGINT', body ->> '$.app.build', NULL) AS BIGINT)
               AS build,
           count(*) AS n_posts, count(DISTINCT uid) AS n_authors,
           coalesce(sum(json_array_length(body, '$.comments')), 0)::BIGINT AS n_comments,
           max(arrived_at) AS last_seen
    FROM bodies WHERE body IS NOT NULL GROUP BY ALL"""


def profile_store_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the accounts into the wide-column profile store and report what changed."""
    accounts = load(spark, data_dir, "accounts")
    cells = load(spark, data_dir, "profile_cells")
    return imports.sync_profiles(
        accounts, cells, new_scratch_path(spark, "profile_store")
    )


PROFILE_STORE_SYNC_SQL = f"""
    WITH {PROFILES_SQL}, {STORED_PROFILES_SQL}
    SELECT coalesce(s.row_key, user_id::VARCHAR) AS row_key,
           CASE WHEN user_id IS NULL THEN 'kept'
                WHEN (a.name, a.profile) IS NOT DISTINCT FROM (s.name, s.profile) THEN 'same'
                WHEN s.row_key IS NULL THEN 'insert'
                ELSE 'update' END AS action,
           if(user_id IS NULL, s.name, a.name) AS name, if(user_id IS NULL, s.profile, a.profile) AS profile
    FROM profiles a FULL JOIN stored_profiles s ON s.row_key = user_id::VARCHAR"""


def follow_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find follow edges present in the relational table or the wide-column store, but not both."""
    stored_edges = extract_stored_edges(load(spark, data_dir, "follow_cells"))
    return consistency.reconcile_edges(
        load(spark, data_dir, "follow_edges"), stored_edges
    )


FOLLOW_STORE_RECONCILIATION_SQL = f"""
    WITH {EDGES_SQL}, {STORED_EDGES_SQL},
    table_edges AS (SELECT follower::VARCHAR AS follower, followee::VARCHAR AS followee FROM follows)
    SELECT follower, followee, 'table' AS found_in, count(*) AS copies
    FROM table_edges ANTI JOIN stored_edges USING (follower, followee) GROUP BY ALL
    UNION ALL
    SELECT follower, followee, 'store', count(*)
    FROM stored_edges ANTI JOIN table_edges USING (follower, followee) GROUP BY ALL"""


def missing_account_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned user IDs that are referenced by follows or posts but have no account."""
    tables = (
        load(spark, data_dir, name) for name in ("follow_edges", "posts", "accounts")
    )
    return consistency.find_orphan_ids(*tables)


MISSING_ACCOUNT_REFERENCES_SQL = """
    SELECT id AS user_id,
           (SELECT count(*) FROM follow_edges WHERE follower = id) AS as_follower,
           (SELECT count(*) FROM follow_edges WHERE followee = id) AS as_followee,
           (SELECT count(*) FROM posts WHERE uid = id) AS as_author
    FROM (
        SELECT follower AS id FROM follow_edges UNION SELECT followee FROM follow_edges
        UNION SELECT uid FROM posts EXCEPT SELECT user_id FROM accounts
    )
    WHERE id IS NOT NULL"""


def closed_account_purge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stores with all data for closed accounts purged, and report removal counts per user and store."""
    return upkeep.purge_closed_accounts(
        Stores.load(spark, data_dir), new_scratch_path(spark, "cleaned")
    )


CLOSED_ACCOUNT_PURGE_JOB_SQL = f"""
    WITH {STORED_EDGES_SQL}, {COMMENTS_SQL},
    named AS (
        SELECT 'follow_edges' AS store, unnest(list_distinct([follower, followee]))::VARCHAR AS text
        FROM follow_edges
        UNION ALL SELECT 'profile_cells', row_key FROM profile_cells
        UNION ALL SELECT 'follow_cells', unnest(list_distinct([try(decode(cell_value)), follower, followee]))
                  FROM follow_cells LEFT JOIN stored_edges USING (row_key)
        UNION ALL SELECT 'posts', uid::VARCHAR FROM posts
        UNION ALL SELECT 'comments', unnest(commenters)::VARCHAR FROM commented
                  WHERE uid IS NULL OR uid IN (SELECT user_id FROM accounts)
    )
    SELECT try_cast(text AS BIGINT) AS user_id, store, count(*) AS n_removed FROM named
    WHERE user_id::VARCHAR = text AND text NOT IN (SELECT a.user_id::VARCHAR FROM accounts a)
    GROUP BY ALL"""


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an SCD Type 2 history of each user's name and profile image from the versioned profile cells."""
    cells = load(spark, data_dir, "profile_cells")
    return upkeep.store_profile_history(
        cells, new_scratch_path(spark, "profile_history")
    )


PROFILE_HISTORY_SQL = f"""
    WITH changes AS (
        FROM ({row_states_sql("profile_cells", "name", "url")})
        WINDOW in_time AS (PARTITION BY row_key ORDER BY written_at)
        QUALIFY a IS DISTINCT FROM lag(a) OVER in_time OR b IS DISTINCT FROM lag(b) OVER in_time
    )
    SELECT row_key, written_at AS valid_from,
           lead(written_at) OVER (PARTITION BY row_key ORDER BY written_at) AS valid_to,
           a AS name, b AS profile
    FROM changes QUALIFY a IS NOT NULL OR b IS NOT NULL"""


def follow_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the followers that each user gained and lost per day in the wide-column follow store."""
    return history.daily_churn(load(spark, data_dir, "follow_cells"))


FOLLOW_CHURN_SQL = f"""
    WITH spans AS (
        SELECT a, b, written_at AS since, lead(written_at) OVER (PARTITION BY row_key ORDER BY since) AS till
        FROM ({row_states_sql("follow_cells", "follower", "followee")})
    ),
    moments AS (
        SELECT b AS user_id, moment::DATE AS change_date,
               bool_or(since < moment AND (till >= moment) IS NOT FALSE) AS held,
               bool_or(since <= moment AND (till > moment) IS NOT FALSE) AS holds
        FROM (SELECT DISTINCT a, b, unnest([since, till]) AS moment FROM spans) JOIN spans USING (a, b)
        GROUP BY a, b, moment
    )
    SELECT user_id, change_date, count(*) FILTER (holds) AS gained, count(*) FILTER (held) AS lost,
           (sum(gained - lost) OVER (PARTITION BY user_id ORDER BY change_date))::BIGINT AS followers
    FROM moments WHERE held <> holds GROUP BY user_id, change_date"""
