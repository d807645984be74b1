"""Follower lists sorted by name and profile picture. Duplicate follow records are preserved."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithspark.operators.graph.edges import EDGE_KEY, filter_valid_edges
from kithspark.plans.lookup import LookupTable
from kithspark.plans.ordering import number_rows
from kithspark.plans.skew import skew_join


def _name_sort_order() -> list[Column]:
    return [F.asc_nulls_last("name"), F.asc_nulls_last("profile")]


def build_follower_lists(follows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each followee's followers with their profiles, numbered by ``pos``.

    Followers without an account are excluded.
    """
    edges = filter_valid_edges(follows).select(*EDGE_KEY)
    followers = skew_join(
        edges, profiles.withColumnRenamed("user_id", "follower"), "follower"
    )
    numbered = number_rows(
        followers, "followee", [*_name_sort_order(), "follower"], sized_by=edges
    )
    return numbered.select("followee", "pos", "follower", "name", "profile")


def lookup_followers(
    ids: DataFrame, followee_index: LookupTable, profile_table: LookupTable
) -> DataFrame:
    """Look up the followers (``pos``, ``name``, ``profile``) of each ``id_param`` in the wide-column store."""
    edges = followee_index.read(ids).selectExpr(
        "followee AS id_param", "follower AS row_key"
    )
    followers = profile_table.join(edges)
    numbered = number_rows(followers.drop("row_key"), "id_param", _name_sort_order())
    return numbered.select("id_param", "pos", "name", "profile")
