"""Jobs that import the site's data stores into tables and sync data between stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithspark.functions.values import exact_time
from kithspark.operators.site.accounts import build_profile_snapshot, profiles
from kithspark.operators.site.consistency import diff_profiles
from kithspark.plans.parallel import run_concurrently
from kithspark.plans.scratch import materialize
from kithspark.plans.skew import skew_join
from kithspark.sinks.quarantine import BAD_DOCUMENTS, BAD_EDGE_CELLS, set_aside
from kithspark.sinks.table import Table
from kithspark.sources.cells import (
    COLUMN_FAMILY,
    PROFILE_CELL_COLUMNS,
    parse_edge_cells,
    stored_profiles,
)
from kithspark.sources.documents import parse_documents, with_parsed_body
from kithspark.sources.lines import filter_valid_rows
from kithspark.sources.tables import SCHEMAS, Source

PROFILES_SCHEMA = (
    "user_id bigint, name string, profile string, n_rows bigint, conflicting boolean"
)
STORED_EDGES_SCHEMA = (
    "row_key string, follower string, followee string, written_at timestamp_ntz"
)
POSTS_SCHEMA = (
    "pid bigint, uid bigint, posted_at timestamp_ntz, content string, image string, "
    "n_comments bigint, doc string, body variant, posted_on date"
)
DOCUMENTS_SCHEMA = "pid bigint, uid bigint, posted string, arrived_at timestamp_ntz, body variant, broken_doc string"


def import_accounts(
    spark: SparkSession, source: Source, table_folder: str
) -> DataFrame:
    """Overwrite the profile table with one row per source account, excluding passwords."""
    accounts = source.read(spark, "accounts")
    return Table(spark, table_folder, PROFILES_SCHEMA).replace(
        build_profile_snapshot(accounts)
    )


def import_edge_cells(follow_cells: DataFrame, table_folder: str) -> DataFrame:
    """Overwrite an edge table with the store's current follows, quarantining edges missing an endpoint."""
    spark = follow_cells.sparkSession
    parsed = materialize(parse_edge_cells(follow_cells))
    edges, _ = run_concurrently(
        spark,
        lambda: Table(spark, table_folder, STORED_EDGES_SCHEMA).replace(
            filter_valid_rows(parsed)
        ),
        lambda: set_aside(parsed, table_folder, BAD_EDGE_CELLS),
    )
    return edges


def _unshredded_variant_table(
    spark: SparkSession, folder: str, schema: str, *partition_by: str
) -> Table:
    """Open a table and disable automatic variant shredding for the whole session.

    Shredding would store a field's integers as decimals whenever any of its values is fractional, making
    a document's types depend on the other documents written with it.
    """
    spark.conf.set("spark.sql.variant.inferShreddingSchema", "false")
    return Table(spark, folder, schema, partition_by=partition_by)


def post_table(spark: SparkSession, folder: str) -> Table:
    """Open the table of imported posts with their raw and parsed documents, partitioned by post date."""
    return _unshredded_variant_table(spark, folder, POSTS_SCHEMA, "posted_on")


def import_posts(posts: DataFrame, table_folder: str) -> DataFrame:
    """Append new posts to the post table, quarantining those with a malformed document or no id."""
    table = post_table(posts.sparkSession, table_folder)
    posted_at = exact_time(F.col("posted"))
    digest = F.sha2(F.to_json(F.struct("pid", "uid", "doc")), 256)
    parsed = parse_documents(
        with_parsed_body(posts.select("pid", "uid", "posted", "doc").distinct())
    ).withColumns(
        {
            "posted_at": posted_at,
            "posted_on": posted_at.cast("date"),
            "fault": F.coalesce("fault", F.when(F.col("pid").isNull(), "no_pid")),
            "digest": F.when(
                F.col("fault").isNotNull() | F.col("pid").isNull(), digest
            ),
        }
    )
    parsed = materialize(parsed)
    run_concurrently(
        posts.sparkSession,
        lambda: table.append_new(filter_valid_rows(parsed), "pid"),
        lambda: set_aside(parsed, table_folder, BAD_DOCUMENTS),
    )
    return table.read()


def document_table(spark: SparkSession, folder: str) -> Table:
    """Open the table of posts with a path-queryable ``body``, or raw text in ``broken_doc`` if unparsable."""
    return _unshredded_variant_table(spark, folder, DOCUMENTS_SCHEMA)


def store_documents(posts: DataFrame, table_folder: str) -> DataFrame:
    """Parse and append posts whose ``pid`` is not yet in the document table, and return the full table."""
    table = document_table(posts.sparkSession, table_folder)
    new_posts = posts.filter("pid IS NOT NULL").distinct()
    if table.last_label() is not None:
        existing_pids = materialize(
            skew_join(table.read().select("pid"), posts.select("pid").distinct(), "pid")
        )
        new_posts = new_posts.join(existing_pids, "pid", "left_anti")
    table.append(
        with_parsed_body(new_posts).withColumn(
            "broken_doc", F.expr("if(body IS NULL, doc, NULL)")
        )
    )
    return table.read()


def profile_store(spark: SparkSession, folder: str) -> Table:
    """Open the wide-column profile store as a table of cell versions."""
    return Table(spark, folder, SCHEMAS["profile_cells"])


def sync_profiles(
    accounts: DataFrame, exported_cells: DataFrame, store_folder: str
) -> DataFrame:
    """Upsert account profiles into the profile store and return the ``action`` for each key.

    A new store is initialized from the exported cells. Changes are appended as new cell versions,
    timestamped after every existing version; a null account field is written as a tombstone.
    """
    store = profile_store(accounts.sparkSession, store_folder)
    is_first_run = store.last_label() is None
    cells = exported_cells if is_first_run else store.read()
    changes = materialize(diff_profiles(profiles(accounts), stored_profiles(cells)))

    next_timestamp = cells.select(
        F.expr("max(written_at) + INTERVAL 1 MICROSECOND")
    ).scalar()
    value_columns = [
        F.col(column).alias(qualifier)
        for qualifier, column in PROFILE_CELL_COLUMNS.items()
    ]
    new_versions = (
        changes.filter("action IN ('insert', 'update')")
        .unpivot("row_key", value_columns, "qualifier", "text")
        .select(
            "row_key",
            F.lit(COLUMN_FAMILY).alias("col_family"),
            "qualifier",
            F.col("text").cast("binary").alias("cell_value"),
            F.greatest(F.localtimestamp(), next_timestamp).alias("written_at"),
        )
    )
    store.append(new_versions.unionByName(cells) if is_first_run else new_versions)
    return changes
