"""Queries that serve site requests, either per route or as a mixed batch."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithspark.functions.values import timestamp_ntz_literal
from kithspark.jobs.lookups import (
    RECORD_LOOKUPS,
    Stores,
    look_up_records,
    open_keyed_stores,
    refresh_keyed_stores,
    write_keyed_stores,
)
from kithspark.jobs.site import answer_route, render_pages, route_requests
from kithspark.operators.site import activity
from kithspark.plans.scratch import new_scratch_path
from kithspark.queries.feeds import timeline_sql
from kithspark.queries.inputs import (
    CUTOFF,
    LOGINS_SQL,
    PROFILES_SQL,
    STORED_EDGES_SQL,
    STORED_PROFILES_SQL,
)
from kithspark.queries.recommendations import ALL_RECOMMENDATIONS_SQL
from kithspark.sources.tables import load


def _answer(spark: SparkSession, data_dir: str, route: str) -> DataFrame:
    requests = load(spark, data_dir, "site_requests")
    return answer_route(
        route, requests, Stores.load(spark, data_dir), new_scratch_path(spark, route)
    )


def _requested_ids_sql(route: str) -> str:
    return f"""
    asked AS (SELECT DISTINCT id_param FROM site_requests WHERE route = '{route}' AND id_param NOTNULL)"""


def _parse_integer_sql(text: str) -> str:
    return f"if(regexp_full_match({text}, '[+-]?[0-9]+'), try_cast({text} AS BIGINT), NULL)"


_PERSON_SQL = "json_merge_patch('{}', json_object('name', name, 'profile', profile))"
_FOLLOWER_ENTRIES_SQL = f"""{STORED_EDGES_SQL}, {STORED_PROFILES_SQL},
    entries AS (
        SELECT id_param,
               row_number() OVER (PARTITION BY id_param ORDER BY name NULLS LAST, profile NULLS LAST) AS pos,
               name, profile
        FROM asked JOIN stored_edges ON followee = id_param JOIN stored_profiles p ON p.row_key = follower
    )"""


def login_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authenticate each login request against the accounts and return the profile or ``Unauthorized``."""
    return _answer(spark, data_dir, "login")


LOGIN_JOB_SQL = f"""
    WITH {LOGINS_SQL}
    SELECT req_id, matched, name, profile, concat('returnRes(', {_PERSON_SQL}, ')') AS response FROM logins"""


def follower_page_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve follower requests from the wide-column store, sorted by name and profile image URL."""
    return _answer(spark, data_dir, "followers")


FOLLOWER_PAGE_JOB_SQL = f"""
    WITH {_requested_ids_sql("followers")}, {_FOLLOWER_ENTRIES_SQL}
    SELECT id_param, coalesce(pos, 0) AS pos, name, profile FROM asked LEFT JOIN entries USING (id_param)"""


def homepage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve homepage requests with all of the user's own post documents, oldest first."""
    return _answer(spark, data_dir, "homepage")


HOMEPAGE_JOB_SQL = f"""
    WITH {_requested_ids_sql("homepage")}
    SELECT id_param,
           if(pid IS NULL, 0, row_number() OVER (PARTITION BY id_param ORDER BY posted NULLS FIRST, pid))
               AS pos,
           pid, posted, doc
    FROM (SELECT id_param, {_parse_integer_sql("id_param")} AS author FROM asked) LEFT JOIN posts ON uid = author
    WHERE author IS NOT NULL"""


def timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve timeline requests with the user's profile, followers and followees' latest 30 posts."""
    return _answer(spark, data_dir, "timeline")


_DELIVERED_SQL = f"""
    SELECT id_param, pid, posted, doc
    FROM asked JOIN stored_edges ON follower = id_param JOIN posts ON uid = {_parse_integer_sql("followee")}"""
TIMELINE_JOB_SQL = f"""
    WITH {_requested_ids_sql("timeline")}, {_FOLLOWER_ENTRIES_SQL}, {PROFILES_SQL}
    SELECT id_param, 'profile' AS section, 1::BIGINT AS pos, name, profile
    FROM asked LEFT JOIN profiles ON user_id::VARCHAR = id_param
    UNION ALL BY NAME SELECT *, 'follower' AS section FROM entries
    UNION ALL BY NAME SELECT *, 'post' AS section FROM ({timeline_sql("id_param", _DELIVERED_SQL)})"""


def recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve recommendation requests with up to ten friends of friends and their profiles."""
    return _answer(spark, data_dir, "recommendation")


RECOMMENDATION_JOB_SQL = f"""
    WITH {_requested_ids_sql("recommendation")},
    lists AS (
        SELECT user_id::VARCHAR AS id_param, list(candidate ORDER BY pos) AS ids,
               list(struct_pack(name, profile) ORDER BY pos) AS people,
               string_agg({_PERSON_SQL}, ',' ORDER BY pos) AS objects
        FROM ({ALL_RECOMMENDATIONS_SQL}) GROUP BY user_id
    )
    SELECT id_param, coalesce(ids, []) AS candidates, coalesce(people, []) AS recommendation,
           concat('returnRes({{"recommendation":[', objects, ']}})') AS response
    FROM asked LEFT JOIN lists USING (id_param)"""


def keyed_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store accounts, follows, profiles and posts keyed by user ID, then look up each requested ID's records."""
    keyed_stores = write_keyed_stores(
        Stores.load(spark, data_dir), new_scratch_path(spark, "keyed"), RECORD_LOOKUPS
    )
    return look_up_records(
        load(spark, data_dir, "site_requests"),
        keyed_stores,
        new_scratch_path(spark, "records"),
    )


KEYED_LOOKUP_JOB_SQL = f"""
    WITH asked AS (SELECT DISTINCT id_param FROM site_requests), {PROFILES_SQL}, {STORED_EDGES_SQL},
    {STORED_PROFILES_SQL},
    ends AS (
        SELECT followee AS id_param, 'follower' AS kind, row_key AS record_key, follower AS other_id
        FROM stored_edges
        UNION ALL SELECT follower, 'followee', row_key, followee FROM stored_edges
    )
    SELECT ends.*, name, profile
    FROM ends JOIN asked USING (id_param) LEFT JOIN stored_profiles ON row_key = other_id
    UNION ALL BY NAME
    SELECT id_param, 'account' AS kind, id_param AS record_key, name, profile
    FROM asked JOIN profiles ON user_id::VARCHAR = id_param
    UNION ALL BY NAME
    SELECT DISTINCT id_param, 'post' AS kind, pid::VARCHAR AS record_key, doc
    FROM asked JOIN posts ON uid = {_parse_integer_sql("id_param")}"""


def keyed_store_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Build keyed stores up to ``cutoff``, apply the newer cells and posts, and look up the requested records."""
    source_stores = Stores.load(spark, data_dir)
    store_dir = new_scratch_path(spark, "keyed")
    base_tables = {"accounts": source_stores.read("accounts")}
    updates = {}
    timestamp_cols = {
        "follow_cells": "written_at",
        "profile_cells": "written_at",
        "posts": "arrived_at",
    }
    for name, timestamp_col in timestamp_cols.items():
        df = source_stores.read(name)
        is_update = F.col(timestamp_col) >= timestamp_ntz_literal(cutoff)
        base_tables[name], updates[name] = df.filter(~is_update), df.filter(is_update)
    write_keyed_stores(Stores(base_tables.__getitem__), store_dir, RECORD_LOOKUPS)
    refresh_keyed_stores(source_stores, updates, store_dir)
    keyed_stores = open_keyed_stores(spark, store_dir, RECORD_LOOKUPS)
    return look_up_records(
        source_stores.read("site_requests"),
        keyed_stores,
        new_scratch_path(spark, "records"),
    )


KEYED_STORE_REFRESH_SQL = KEYED_LOOKUP_JOB_SQL


def _answer_from_keyed_stores(
    spark: SparkSession, data_dir: str, route: str, *names: str
) -> DataFrame:
    source_stores = Stores.load(spark, data_dir)
    stores = Stores(
        source_stores.read,
        write_keyed_stores(source_stores, new_scratch_path(spark, "keyed"), names),
    )
    return answer_route(
        route,
        source_stores.read("site_requests"),
        stores,
        new_scratch_path(spark, route),
    )


def keyed_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve timeline requests from stores keyed by user ID, using bucketed joins."""
    return _answer_from_keyed_stores(spark, data_dir, "timeline", *RECORD_LOOKUPS)


KEYED_TIMELINE_JOB_SQL = TIMELINE_JOB_SQL


def keyed_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve recommendation requests from stores keyed by user ID, with one key lookup per hop."""
    return _answer_from_keyed_stores(
        spark, data_dir, "recommendation", "follows", "accounts"
    )


KEYED_RECOMMENDATION_JOB_SQL = RECOMMENDATION_JOB_SQL


def request_routing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a mixed batch of requests, dispatch each by route and log the outcomes."""
    requests = load(spark, data_dir, "site_requests")
    return route_requests(
        requests, Stores.load(spark, data_dir), new_scratch_path(spark, "answers")
    )


REQUEST_ROUTING_JOB_SQL = f"""
    WITH {LOGINS_SQL},
    sizes AS (
        SELECT 'followers' AS route, id_param, max(pos) AS n_people, NULL::BIGINT AS n_posts
        FROM ({FOLLOWER_PAGE_JOB_SQL}) GROUP BY id_param
        UNION ALL
        SELECT 'homepage', id_param, NULL, max(pos) FROM ({HOMEPAGE_JOB_SQL}) GROUP BY id_param
        UNION ALL
        SELECT 'timeline', id_param, count(*) FILTER (section = 'follower'), count(pid)
        FROM ({TIMELINE_JOB_SQL}) GROUP BY id_param
        UNION ALL
        SELECT 'recommendation', id_param, len(candidates), NULL FROM ({RECOMMENDATION_JOB_SQL})
    )
    SELECT DISTINCT r.req_id, r.route,
           CASE WHEN r.route = 'login' THEN if(matched, 'ok', 'unauthorized')
                WHEN s.route IS NOT NULL THEN 'ok'
                WHEN r.route IN ('followers', 'homepage', 'timeline', 'recommendation') THEN 'bad_request'
                ELSE 'not_found' END AS status,
           n_people, n_posts
    FROM site_requests r LEFT JOIN logins USING (req_id)
    LEFT JOIN sizes s ON s.route = r.route AND s.id_param = r.id_param"""


def page_response_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render and store the full response body for every follower, homepage and timeline request."""
    requests = load(spark, data_dir, "site_requests")
    return render_pages(
        requests, Stores.load(spark, data_dir), new_scratch_path(spark, "pages")
    )


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the request log per user ID, starting a new session after a gap of more than 30 minutes."""
    return activity.sessionize_requests(
        load(spark, data_dir, "site_requests"), load(spark, data_dir, "accounts")
    )


VISIT_SESSIONS_SQL = f"""
    WITH {LOGINS_SQL},
    calls AS (
        SELECT *, lag(requested_at) OVER (PARTITION BY id_param ORDER BY requested_at, req_id) AS previous
        FROM (SELECT DISTINCT req_id, id_param, route, requested_at FROM site_requests WHERE id_param NOTNULL)
    ),
    numbered AS (
        SELECT *, count(*) FILTER (previous IS NULL OR requested_at > previous + INTERVAL 30 MINUTES)
                  OVER (PARTITION BY id_param ORDER BY requested_at, req_id) AS visit_no
        FROM calls
    )
    SELECT id_param, visit_no, min(requested_at) AS started_at, max(requested_at) AS ended_at,
           count(*) AS n_requests, first(route ORDER BY requested_at, req_id) AS entry_route,
           last(route ORDER BY requested_at, req_id) AS exit_route,
           bool_or(req_id IN (SELECT req_id FROM logins WHERE matched)) AS signed_in
    FROM numbered GROUP BY id_param, visit_no"""


def login_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly login retention, with cohorts based on the week of each user's first successful login."""
    return activity.login_retention(
        load(spark, data_dir, "site_requests"), load(spark, data_dir, "accounts")
    )


LOGIN_RETENTION_SQL = f"""
    WITH {LOGINS_SQL},
    active AS (
        SELECT DISTINCT id_param, date_trunc('week', requested_at)::DATE AS week FROM logins WHERE matched
    ),
    cohorts AS (
        SELECT id_param, min(week) AS cohort_week, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
        FROM active GROUP BY id_param
    )
    SELECT cohort_week, (week - cohort_week) // 7 AS weeks_later, count(*) AS n_active, cohort_size,
           n_active / cohort_size AS retention
    FROM active JOIN cohorts USING (id_param) GROUP BY cohort_week, weeks_later, cohort_size"""
