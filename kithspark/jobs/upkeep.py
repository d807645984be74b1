"""Jobs that maintain the site's derived tables: purged stores, profile history and the post search index."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from kithspark.jobs.lookups import Stores
from kithspark.operators.site import erasure
from kithspark.operators.site.history import build_profile_history
from kithspark.operators.text.post_search import build_inverted_index
from kithspark.plans.parallel import run_concurrently
from kithspark.sinks.table import Table
from kithspark.sources.tables import SCHEMAS

REMOVALS_SCHEMA = "user_id bigint, store string, n_removed bigint"
PROFILE_HISTORY_SCHEMA = "row_key string, valid_from timestamp_ntz, valid_to timestamp_ntz, name string, profile string"
POST_INDEX_SCHEMA = "word string, pid bigint, uid bigint, posted string"

_PURGE_FUNCTIONS = {
    "follow_edges": erasure.purge_follow_edges,
    "follow_cells": erasure.purge_follow_cells,
    "profile_cells": erasure.purge_profile_cells,
    "posts": erasure.purge_posts,
}


def cleaned_store(spark: SparkSession, output_folder: str, store_name: str) -> Table:
    """Return the purged copy of a store written by :func:`purge_closed_accounts`."""
    return Table(spark, f"{output_folder}/{store_name}", SCHEMAS[store_name])


def purge_closed_accounts(stores: Stores, output_folder: str) -> DataFrame:
    """Copy the stores, excluding data about users with no account, and return a report of the removals.

    The inputs are not modified. Each copy is written atomically, and the report is written last.
    """
    accounts = stores.read("accounts")
    spark = accounts.sparkSession

    def purge_store(store_name: str) -> DataFrame:
        retained_rows, removals = _PURGE_FUNCTIONS[store_name](
            stores.read(store_name), accounts
        )
        cleaned_store(spark, output_folder, store_name).replace(retained_rows)
        return removals

    removals = reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(purge_store, name) for name in _PURGE_FUNCTIONS)
        ),
    )
    return Table(spark, f"{output_folder}/report", REMOVALS_SCHEMA).replace(removals)


def store_profile_history(profile_cells: DataFrame, table_folder: str) -> DataFrame:
    """Overwrite the history table (SCD Type 2) of each user's name and profile picture."""
    table = Table(profile_cells.sparkSession, table_folder, PROFILE_HISTORY_SCHEMA)
    return table.replace(build_profile_history(profile_cells))


def post_index(spark: SparkSession, folder: str) -> Table:
    """Return the inverted index table used for post search."""
    return Table(spark, folder, POST_INDEX_SCHEMA)


def index_posts(posts: DataFrame, table_folder: str) -> DataFrame:
    """Rebuild and overwrite the inverted index of posts."""
    return post_index(posts.sparkSession, table_folder).replace(
        build_inverted_index(posts)
    )
