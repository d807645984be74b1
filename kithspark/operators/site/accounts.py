"""Profile lookups and login validation against the accounts table, which may contain duplicate ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithspark.functions.values import exact_id
from kithspark.operators.site.requests import get_requested_ids, get_login_attempts
from kithspark.plans.lookup import LookupTable, filter_by_keys
from kithspark.plans.scratch import materialize
from kithspark.plans.skew import skew_join

# Placeholder name and profile picture returned for a failed login.
UNAUTHORIZED_NAME = "Unauthorized"
UNAUTHORIZED_PROFILE = "#"


def _sortable_profile() -> Column:
    """Return a struct that sorts by name, then picture URL, with nulls last."""
    return F.expr(
        "struct(user_name IS NULL, user_name AS name, url IS NULL, url AS profile)"
    )


def build_profile_snapshot(accounts: DataFrame) -> DataFrame:
    """Deduplicate accounts to one ``name`` and ``profile`` per id, with ``n_rows`` and a ``conflicting`` flag."""
    return (
        accounts.groupBy("user_id")
        .agg(
            F.min(_sortable_profile()).alias("least"),
            F.max(_sortable_profile()).alias("most"),
            F.count("*").alias("n_rows"),
        )
        .selectExpr(
            "user_id",
            "least.name",
            "least.profile",
            "n_rows",
            "least != most AS conflicting",
        )
    )


def profiles(accounts: DataFrame) -> DataFrame:
    """Return ``user_id``, ``name`` and ``profile``, keeping the smallest (name, profile) pair per id."""
    return build_profile_snapshot(accounts).select("user_id", "name", "profile")


def lookup_profiles(ids: DataFrame, profile_table: LookupTable) -> DataFrame:
    """Add ``name`` and ``profile`` for each ``id_param`` from a :func:`profiles` table; null if not found."""
    matched_profiles = profile_table.read(ids.select(exact_id(F.col("id_param"))))
    matched_profiles = matched_profiles.selectExpr(
        "string(user_id) AS id_param", "name", "profile"
    )
    return skew_join(ids, matched_profiles, "id_param", "left")


def check_logins(logins: DataFrame, accounts: DataFrame) -> DataFrame:
    """Validate logins, replacing ``pwd_param`` with ``matched`` and the ``name`` and ``profile`` to display.

    The id and password must match an account row byte for byte; nulls never match.
    """
    credentials = accounts.groupBy(
        F.expr("string(user_id) AS id_param"), F.col("passwd").alias("pwd_param")
    ).agg(F.min(_sortable_profile()).alias("account"))
    is_matched = F.col("account").isNotNull()
    return skew_join(logins, credentials, ["id_param", "pwd_param"], "left").select(
        *(name for name in logins.columns if name != "pwd_param"),
        is_matched.alias("matched"),
        F.when(is_matched, F.col("account.name"))
        .otherwise(UNAUTHORIZED_NAME)
        .alias("name"),
        F.when(is_matched, F.col("account.profile"))
        .otherwise(UNAUTHORIZED_PROFILE)
        .alias("profile"),
    )


def check_login_requests(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Run :func:`check_logins` on a batch of requests, materializing only their ids to prefilter accounts."""
    ids = materialize(get_requested_ids(requests, "login")).select(
        exact_id(F.col("id_param"))
    )
    return check_logins(
        get_login_attempts(requests), filter_by_keys(accounts, "user_id", ids)
    )
