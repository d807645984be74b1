"""Lookups by user id over the site's data stores, backed by export scans or keyed tables."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithspark.functions.values import exact_id, integer_id
from kithspark.operators.graph.edges import EDGE_KEY
from kithspark.operators.site.accounts import profiles
from kithspark.plans.lookup import LookupTable, Scan, filter_by_keys
from kithspark.plans.parallel import run_concurrently
from kithspark.plans.scratch import materialize
from kithspark.sinks.keyed import KeyedTable
from kithspark.sinks.patched import PatchedTable
from kithspark.sinks.table import Table
from kithspark.sources.cells import EdgesByEnd, stored_profiles
from kithspark.sources.tables import Source, load

RECORDS_SCHEMA = (
    "id_param string, kind string, record_key string, other_id string, name string, profile string, "
    "doc string"
)

# Lookup name -> (source export, scan factory). No lookup exposes passwords.
LOOKUPS: dict[str, tuple[str, Callable[[DataFrame], Scan]]] = {
    "accounts": ("accounts", partial(Scan, key="user_id", finish=profiles)),
    "profiles": ("profile_cells", partial(Scan, key="row_key", finish=stored_profiles)),
    "followers": ("follow_cells", partial(EdgesByEnd, end="followee")),
    "followees": ("follow_cells", partial(EdgesByEnd, end="follower")),
    "posts": (
        "posts",
        lambda df: Scan(df.select("pid", "uid", "posted", "doc"), "uid"),
    ),
    "follows": ("follow_edges", lambda df: Scan(df.select(*EDGE_KEY), "follower")),
}
# The lookups needed to fetch a user's records.
RECORD_LOOKUPS = ("accounts", "profiles", "followers", "followees", "posts")
# Change key of each export. When a row changes, all rows with the same key are reloaded.
CHANGE_KEY_COLUMNS = {
    "accounts": "user_id",
    "profile_cells": "row_key",
    "follow_cells": "row_key",
    "posts": "pid",
    "follow_edges": "follower",
}


class Stores:
    """Data sources for serving requests: the given ``keyed`` tables, with the exports as a fallback.

    Exports are opened lazily through ``read(name)``.
    """

    def __init__(
        self,
        read: Callable[[str], DataFrame],
        keyed: Mapping[str, LookupTable] | None = None,
    ):
        self.read, self.keyed = read, keyed or {}

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        data_dir: str,
        sources: Mapping[str, Source] | None = None,
    ) -> Self:
        """Open the stores in a data directory, applying any path or format overrides in ``sources``."""

        def read(name: str) -> DataFrame:
            return (
                sources[name].read(spark, name)
                if name in (sources or ())
                else load(spark, data_dir, name)
            )

        return cls(read)

    def __getitem__(self, name: str) -> LookupTable:
        """Return the named lookup from ``LOOKUPS``, preferring its keyed table over an export scan."""
        return self.keyed.get(name) or self.scan(name)

    def scan(self, name: str) -> Scan:
        """Return the named lookup from ``LOOKUPS`` as a scan of its export."""
        export, build_scan = LOOKUPS[name]
        return build_scan(self.read(export))


def write_keyed_stores(
    stores: Stores, folder: str, names: Iterable[str] = LOOKUPS
) -> dict[str, KeyedTable]:
    """Write a snapshot of the exports keyed by user id, with one table per lookup."""
    write_tasks = {}
    for name in names:
        scan = stores.scan(name)
        df = scan.whole()
        write_tasks[name] = partial(KeyedTable.write, df, f"{folder}/{name}", scan.key)
    return (
        dict(zip(write_tasks, run_concurrently(df.sparkSession, *write_tasks.values())))
        if write_tasks
        else {}
    )


def open_keyed_stores(
    spark: SparkSession, folder: str, names: Iterable[str] = LOOKUPS
) -> dict[str, LookupTable]:
    """Open the tables written by :func:`write_keyed_stores`, including all subsequent refreshes."""
    return {name: PatchedTable(spark, f"{folder}/{name}") for name in names}


def refresh_keyed_stores(
    stores: Stores, changes: Mapping[str, DataFrame], folder: str
) -> None:
    """Incrementally sync keyed stores with the exports, given each export's inserted, updated or deleted rows.

    Change rows only identify the keys to reload, so they may be duplicated or out of order: a late-arriving
    cell version never overwrites a newer one. The refresh is not atomic across tables; rerun it if interrupted.
    """
    if unknown_exports := changes.keys() - CHANGE_KEY_COLUMNS.keys():
        raise ValueError(
            f"no keyed store is made from {', '.join(sorted(unknown_exports))}"
        )

    def refresh_export(export: str) -> None:
        spark = changes[export].sparkSession
        key_column = CHANGE_KEY_COLUMNS[export]
        changed_keys = materialize(changes[export].select(key_column).distinct())
        current_rows = filter_by_keys(stores.read(export), key_column, changed_keys)
        update_tasks = (
            partial(
                PatchedTable(spark, f"{folder}/{name}").change,
                changed_keys,
                build_scan(current_rows).whole(),
            )
            for name, (source, build_scan) in LOOKUPS.items()
            if source == export
        )
        run_concurrently(spark, *update_tasks)

    if changes:
        spark = next(iter(changes.values())).sparkSession
        run_concurrently(
            spark, *(partial(refresh_export, export) for export in changes)
        )


def look_up_records(
    requests: DataFrame, lookups: Mapping[str, LookupTable], table_folder: str
) -> DataFrame:
    """Save the account, followers, followees and posts for each ``id_param``, one row per record.

    Each follow edge is enriched with the other user's profile. Ids are compared as strings, except
    for post author ids, which are compared as integers.
    """
    ids = materialize(requests.select("id_param").dropna().distinct())

    def fetch_accounts() -> DataFrame:
        matched_accounts = lookups["accounts"].read(
            ids.select(exact_id(F.col("id_param")))
        )
        return matched_accounts.selectExpr(
            "string(user_id) AS id_param",
            "'account' AS kind",
            "id_param AS record_key",
            "name",
            "profile",
        )

    def fetch_follows() -> DataFrame:
        edges_by_direction = [
            lookups[f"{kind}s"]
            .read(ids)
            .selectExpr(
                f"{id_column} AS id_param",
                f"'{kind}' AS kind",
                "row_key AS record_key",
                kind,
            )
            .withColumnRenamed(kind, "row_key")
            for kind, id_column in zip(EDGE_KEY, reversed(EDGE_KEY))
        ]
        enriched_edges = lookups["profiles"].join(
            DataFrame.union(*edges_by_direction), "left"
        )
        return enriched_edges.withColumnRenamed("row_key", "other_id")

    def fetch_posts() -> DataFrame:
        matched_posts = lookups["posts"].join(
            ids.withColumn("uid", integer_id(F.col("id_param")))
        )
        return matched_posts.selectExpr(
            "id_param", "'post' AS kind", "string(pid) AS record_key", "doc"
        ).distinct()

    record_dfs = run_concurrently(
        ids.sparkSession, fetch_accounts, fetch_follows, fetch_posts
    )
    all_records = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), record_dfs
    )
    return Table(ids.sparkSession, table_folder, RECORDS_SCHEMA).replace(all_records)
