"""Jobs that process a batch of site requests, with one query plan per route.

Each route upserts its responses into a table, so rerunning a batch or retrying after a failure is
idempotent. Each route also returns its results in tabular form. Only the store rows for the requested
users are shuffled, and only those rows are read from keyed stores.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithspark.jobs.lookups import Stores
from kithspark.operators.recommend.friends_of_friends import lookup_recommendations
from kithspark.operators.site import responses
from kithspark.operators.site.accounts import check_login_requests, lookup_profiles
from kithspark.operators.site.feeds import lookup_homepages, lookup_timelines
from kithspark.operators.site.followers import lookup_followers
from kithspark.operators.site.requests import (
    get_requested_ids,
    filter_by_route,
    get_rejected_requests,
    validate_requests,
)
from kithspark.plans.parallel import run_concurrently
from kithspark.plans.scratch import materialize
from kithspark.plans.skew import skew_join
from kithspark.sinks.quarantine import BAD_REQUESTS, set_aside
from kithspark.sinks.table import Table

LOGIN_RESPONSES_SCHEMA = (
    "req_id bigint, matched boolean, name string, profile string, response string"
)
RESPONSE_PARTS_SCHEMA = "id_param string, part bigint, response string"
COUNTED_PARTS_SCHEMA = (
    f"{RESPONSE_PARTS_SCHEMA}, is_whole boolean, n_followers bigint, n_posts bigint"
)
RECOMMENDATION_RESPONSES_SCHEMA = (
    "id_param string, candidates array<bigint>, "
    "recommendation array<struct<name: string, profile: string>>, response string"
)
PAGE_ROUTES = ("followers", "homepage", "timeline")
PAGE_RESPONSES_SCHEMA = (
    "route string, id_param string, n_followers bigint, n_posts bigint, response string"
)
REQUEST_LOG_SCHEMA = (
    "req_id bigint, route string, status string, n_people bigint, n_posts bigint"
)


def response_table(spark: SparkSession, folder: str, route: str) -> Table:
    """Return a route's response table, keyed by ``req_id`` for logins and by ``id_param`` otherwise."""
    if route == "login":
        return Table(spark, folder, LOGIN_RESPONSES_SCHEMA, key="req_id")
    schema = (
        RECOMMENDATION_RESPONSES_SCHEMA
        if route == "recommendation"
        else RESPONSE_PARTS_SCHEMA
    )
    return Table(spark, folder, schema, key="id_param")


def request_log(spark: SparkSession, output_folder: str) -> Table:
    """Return the table that logs the outcome of every request routed to ``output_folder``."""
    return Table(spark, f"{output_folder}/log", REQUEST_LOG_SCHEMA, key="req_id")


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _with_empty_responses(entries: DataFrame, ids: DataFrame) -> DataFrame:
    """Add a placeholder row with ``pos`` 0 for each ID that has no entries."""
    unmatched_ids = ids.join(
        entries.select("id_param").distinct(), "id_param", "left_anti"
    )
    return _union_by_name(entries, unmatched_ids.withColumn("pos", F.lit(0)))


def _handle_logins(requests: DataFrame, stores: Stores, table: Table) -> DataFrame:
    """Authenticate against the source accounts table, since keyed stores must not contain passwords."""
    login_results = check_login_requests(requests, stores.read("accounts"))
    return table.upsert(
        login_results.withColumn("response", responses.response("name", "profile"))
    )


def _handle_followers(requests: DataFrame, stores: Stores, table: Table) -> DataFrame:
    ids = materialize(get_requested_ids(requests, "followers"))
    entries = lookup_followers(ids, stores["followers"], stores["profiles"])
    table.upsert(responses.build_follower_responses(ids, entries))
    return _with_empty_responses(entries, ids)


def _handle_homepages(requests: DataFrame, stores: Stores, table: Table) -> DataFrame:
    ids = materialize(get_requested_ids(requests, "homepage"))
    entries = lookup_homepages(ids, stores["posts"])
    table.upsert(responses.build_homepage_responses(ids, entries))
    return _with_empty_responses(entries, ids)


def _handle_timelines(requests: DataFrame, stores: Stores, table: Table) -> DataFrame:
    ids = materialize(get_requested_ids(requests, "timeline"))
    sections = run_concurrently(
        requests.sparkSession,
        lambda: materialize(lookup_profiles(ids, stores["accounts"])),
        lambda: lookup_followers(ids, stores["followers"], stores["profiles"]),
        lambda: materialize(
            lookup_timelines(ids, stores["followees"], stores["posts"])
        ),
    )
    table.upsert(responses.build_timeline_responses(*sections))
    profile, followers, posts = sections
    return _union_by_name(
        profile.selectExpr(
            "id_param", "'profile' AS section", "1L AS pos", "name", "profile"
        ),
        followers.withColumn("section", F.lit("follower")),
        posts.withColumn("section", F.lit("post")),
    )


def _handle_recommendations(
    requests: DataFrame, stores: Stores, table: Table
) -> DataFrame:
    follows = stores["follows"]
    accounts = stores["accounts"]
    recommendations = lookup_recommendations(
        get_requested_ids(requests, "recommendation"), follows, accounts
    )
    return table.upsert(
        recommendations.withColumn("response", responses.response("recommendation"))
    )


_ROUTE_HANDLERS = {
    "login": _handle_logins,
    "followers": _handle_followers,
    "homepage": _handle_homepages,
    "timeline": _handle_timelines,
    "recommendation": _handle_recommendations,
}


def _dispatch_route(
    route: str, requests: DataFrame, stores: Stores, folder: str
) -> DataFrame:
    return _ROUTE_HANDLERS[route](
        requests, stores, response_table(requests.sparkSession, folder, route)
    )


def answer_route(
    route: str, requests: DataFrame, stores: Stores, output_folder: str
) -> DataFrame:
    """Process the requests for one route and quarantine those with an invalid ID."""
    results, _ = run_concurrently(
        requests.sparkSession,
        partial(_dispatch_route, route, requests, stores, output_folder),
        partial(
            set_aside,
            get_rejected_requests(filter_by_route(requests, route)),
            output_folder,
            BAD_REQUESTS,
        ),
    )
    return results


def _compute_response_sizes(results_by_route: dict[str, DataFrame]) -> DataFrame:
    """Return ``n_people`` and ``n_posts`` per ``route`` and ``id_param``; null where not applicable to a route."""
    agg_exprs_by_route = {
        "followers": ["count_if(name IS NOT NULL OR profile IS NOT NULL) AS n_people"],
        "homepage": ["count(pid) AS n_posts"],
        "timeline": [
            "count_if(section = 'follower') AS n_people",
            "count(pid) AS n_posts",
        ],
        "recommendation": ["sum(size(candidates)) AS n_people"],
    }
    return _union_by_name(
        *(
            results_by_route[route]
            .groupBy(F.lit(route).alias("route"), "id_param")
            .agg(*map(F.expr, agg_exprs))
            for route, agg_exprs in agg_exprs_by_route.items()
            if route in results_by_route
        )
    )


def _process_routes(
    tables: Mapping[str, Table], requests: DataFrame, stores: Stores, output_folder: str
) -> dict[str, DataFrame]:
    """Process several routes concurrently, each writing to its own table, and quarantine invalid requests."""
    _, *results = run_concurrently(
        requests.sparkSession,
        partial(
            set_aside, get_rejected_requests(requests), output_folder, BAD_REQUESTS
        ),
        *(
            partial(_ROUTE_HANDLERS[route], requests, stores, table)
            for route, table in tables.items()
        ),
    )
    return dict(zip(tables, results, strict=True))


def render_pages(requests: DataFrame, stores: Stores, output_folder: str) -> DataFrame:
    """Process the follower, homepage and timeline requests, and store each response as a single string.

    Complete responses are upserted into the ``pages`` table; each route's subfolder holds the response parts.
    """
    spark = requests.sparkSession
    requests = requests.filter(F.col("route").isin(*PAGE_ROUTES))
    tables = {
        route: Table(
            spark, f"{output_folder}/{route}", COUNTED_PARTS_SCHEMA, "id_param"
        )
        for route in PAGE_ROUTES
    }
    _process_routes(tables, requests, stores, output_folder)

    def assemble_responses(route: str) -> DataFrame:
        return responses.merge_response_parts(tables[route].last_written()).withColumn(
            "route", F.lit(route)
        )

    table = Table(
        spark,
        f"{output_folder}/pages",
        PAGE_RESPONSES_SCHEMA,
        key=["route", "id_param"],
    )
    return table.upsert(_union_by_name(*map(assemble_responses, PAGE_ROUTES)))


def route_requests(
    requests: DataFrame, stores: Stores, output_folder: str
) -> DataFrame:
    """Process a mixed batch, writing one subfolder per route, then log and return each request's outcome.

    The log is written last, so every logged request is guaranteed to have a response or quarantine record.
    """
    spark = requests.sparkSession
    tables = {
        route: response_table(spark, f"{output_folder}/{route}", route)
        for route in _ROUTE_HANDLERS
    }
    results = _process_routes(tables, requests, stores, output_folder)
    non_logins = (
        requests.filter("route != 'login'")
        .select("req_id", "route", "id_param")
        .distinct()
    )
    non_logins = skew_join(
        validate_requests(non_logins),
        _compute_response_sizes(results),
        ["route", "id_param"],
        "left",
    )
    logins = results["login"].selectExpr(
        "req_id", "'login' AS route", "if(matched, 'ok', 'unauthorized') AS status"
    )
    outcomes = _union_by_name(
        non_logins.withColumn("status", F.expr("nvl(fault, 'ok')")), logins
    )
    return request_log(spark, output_folder).upsert(outcomes)
