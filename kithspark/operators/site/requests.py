"""Validate a mixed batch of requests and split it by route."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithspark.functions.values import integer_id

ROUTES = ("login", "followers", "homepage", "timeline", "recommendation")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add a ``fault`` column: ``not_found`` or ``bad_request`` for invalid requests, otherwise null.

    Logins are always valid, even if authentication later fails, and so are requests for unknown users.
    """
    route = F.col("route")
    id_param = F.col("id_param")
    has_valid_id = F.when(
        route == "homepage", integer_id(id_param).isNotNull()
    ).otherwise(id_param.isNotNull())
    fault = F.when(~route.isin(*ROUTES), "not_found").when(
        (route != "login") & ~has_valid_id, "bad_request"
    )
    return requests.withColumn("fault", fault)


def filter_by_route(requests: DataFrame, route: str) -> DataFrame:
    """Return the requests that exactly match ``route``."""
    return requests.filter(F.col("route") == route)


def get_login_attempts(requests: DataFrame) -> DataFrame:
    """Return deduplicated login requests: ``req_id``, ``id_param``, ``pwd_param``, ``requested_at``."""
    return (
        filter_by_route(requests, "login")
        .select("req_id", "id_param", "pwd_param", "requested_at")
        .distinct()
    )


def get_requested_ids(requests: DataFrame, route: str) -> DataFrame:
    """Return the distinct ``id_param`` values of a route's valid requests.

    Requests for the same id share a response.
    """
    return (
        validate_requests(filter_by_route(requests, route))
        .filter("fault IS NULL")
        .select("id_param")
        .distinct()
    )


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the deduplicated requests that have a ``fault``, with the password column dropped."""
    return (
        validate_requests(requests.drop("pwd_param"))
        .filter("fault IS NOT NULL")
        .distinct()
    )
