"""Command-line interface: ``python -m kithspark <command> ...``, with one subcommand per job.

A command's arguments are derived from its function's parameters after ``spark``. Parameters without a
default are positional; the rest are options. ``--sources`` points to a JSON file that overrides the
``path``, ``format`` and reader ``options`` of any table in the data directory.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from kithspark.filesystem import exists, read_text_file
from kithspark.jobs import (
    crawls,
    edge_lists,
    imports,
    lookups,
    phrases,
    ranks,
    site,
    suggestions,
    upkeep,
)
from kithspark.jobs.lookups import CHANGE_KEY_COLUMNS, RECORD_LOOKUPS, Stores
from kithspark.jobs.search_bar import upsert_input_suggestions, publish_keyed_models
from kithspark.operators.graph.pagerank import TOLERANCE
from kithspark.operators.graph.sharding import (
    N_SHARDS,
    BALANCE_TOLERANCE,
    assign_shards,
)
from kithspark.operators.site.schemas import infer_document_schema
from kithspark.operators.text import post_search
from kithspark.operators.text.suggestions import COUNT_THRESHOLD
from kithspark.plans.parallel import ensure_parallelism
from kithspark.plans.scratch import scratch_scope
from kithspark.plans.small import create_small_df
from kithspark.queries.catalog import discover_queries
from kithspark.session import build_session
from kithspark.sinks.table import Table, save_table
from kithspark.sources.documents import read_post_export
from kithspark.sources.lines import read_lines
from kithspark.sources.tables import (
    SCHEMAS,
    Source,
    load,
    read_files,
    read_stream,
    table_path,
)
from kithspark.streaming.follows import FollowBacks, FollowerCounts, Recommendations
from kithspark.streaming.requests import RequestRouter
from kithspark.streaming.site import FailedLoginAlerts, LoginChecks, Profiles, Timelines
from kithspark.streaming.text import Completions, PhraseCounts

# Streaming job name -> (job class, static tables from the data directory to join the stream with).
STREAMS = {
    "phrase-counts": (PhraseCounts, []),
    "completions": (Completions, []),
    "follower-counts": (FollowerCounts, []),
    "follow-backs": (FollowBacks, []),
    "recommendations": (Recommendations, []),
    "login-checks": (LoginChecks, ["accounts"]),
    "failed-logins": (FailedLoginAlerts, ["accounts"]),
    "timelines": (Timelines, ["follow_edges"]),
    "profiles": (Profiles, []),
}


def _load_sources(spark: SparkSession, path: str) -> dict[str, Source]:
    """Load per-table source overrides from the ``--sources`` JSON file."""
    config_json = read_text_file(spark, path) if path else "{}"
    if config_json is None:
        raise FileNotFoundError(path)
    sources = {
        name: Source(**fields) for name, fields in json.loads(config_json).items()
    }
    if unknown_tables := sources.keys() - SCHEMAS.keys():
        raise ValueError(
            f"{path} names unknown tables: {', '.join(sorted(unknown_tables))}"
        )
    return sources


def load_counts(spark: SparkSession, input_folder: str, table_folder: str) -> None:
    """Load count files into a phrase count table, skipping files already loaded."""
    phrases.PhraseCountStore(spark, table_folder).load_counts(
        read_lines(spark, input_folder)
    )


def merge_text(spark: SparkSession, input_folder: str, table_folder: str) -> None:
    """Merge phrase counts from text files into a phrase count table, skipping files already merged."""
    phrases.PhraseCountStore(spark, table_folder).merge_text(
        ensure_parallelism(read_lines(spark, input_folder))
    )


def find_recurring(
    spark: SparkSession,
    input_folder: str,
    table_folder: str,
    threshold: int = COUNT_THRESHOLD,
) -> None:
    """Find and save recurring phrases of any length from a directory of raw text."""
    phrases.store_recurring_phrases(
        ensure_parallelism(read_lines(spark, input_folder)), table_folder, threshold
    )


def key_suggestions(spark: SparkSession, table_folder: str, keyed_folder: str) -> None:
    """Put the models of build-suggestions in service, laid out by what is typed."""
    model_table = Table(spark, table_folder, suggestions.MODEL_ROWS)
    if model_table.last_label() is None:
        raise FileNotFoundError(f"{table_folder} holds no models")
    publish_keyed_models(model_table.read(), keyed_folder)


def suggest(
    spark: SparkSession, input_folder: str, keyed_folder: str, table_folder: str
) -> None:
    """Suggest completions or next words for typed inputs, reading only the matching keys."""
    upsert_input_suggestions(
        read_files(spark, input_folder, "typed_inputs"), keyed_folder, table_folder
    )


def validate_counts(
    spark: SparkSession, data_dir: str, output_folder: str, strict: bool = False
) -> None:
    """Quarantine invalid count lines from a data directory and save a per-file report."""
    report = phrases.validate_count_lines(
        load(spark, data_dir, "phrase_count_lines"), output_folder, strict
    )
    save_table(report, output_folder)


def import_edges(
    spark: SparkSession, input_folder: str, table_folder: str, strict: bool = False
) -> None:
    """Load a directory of edge files into a typed table of distinct edges."""
    edge_lists.import_edge_lines(read_lines(spark, input_folder), table_folder, strict)


def merge_crawl(
    spark: SparkSession, input_folder: str, table_folder: str, strict: bool = False
) -> None:
    """Merge edge files into a stored follow graph, skipping files already merged."""
    crawls.CrawledGraph(spark, table_folder).merge(
        read_lines(spark, input_folder), strict
    )


def import_accounts(
    spark: SparkSession, data_dir: str, table_folder: str, sources: str = ""
) -> None:
    """Import accounts into a profile table with one row per user, excluding passwords."""
    source = _load_sources(spark, sources).get(
        "accounts", Source(table_path(data_dir, "accounts"))
    )
    imports.import_accounts(spark, source, table_folder)


def import_cells(spark: SparkSession, data_dir: str, table_folder: str) -> None:
    """Convert the cells of the wide-column follow store into a table of current edges."""
    imports.import_edge_cells(load(spark, data_dir, "follow_cells"), table_folder)


def import_posts(spark: SparkSession, export_folder: str, table_folder: str) -> None:
    """Import a directory of newline-delimited document exports into the post table."""
    imports.import_posts(read_post_export(spark, export_folder), table_folder)


def parse_posts(
    spark: SparkSession, data_dir: str, table_folder: str, schema_folder: str = ""
) -> None:
    """Append new posts to a table of parsed documents and optionally save a schema report."""
    documents = imports.store_documents(load(spark, data_dir, "posts"), table_folder)
    if schema_folder:
        save_table(infer_document_schema(documents), schema_folder)


def sync_profiles(spark: SparkSession, data_dir: str, store_folder: str) -> None:
    """Sync account profiles to the profile store and print row counts by action."""
    accounts = load(spark, data_dir, "accounts")
    cells = load(spark, data_dir, "profile_cells")
    imports.sync_profiles(accounts, cells, store_folder).groupBy(
        "action"
    ).count().show()


def settle_ranks(
    spark: SparkSession, data_dir: str, table_folder: str, tolerance: float = TOLERANCE
) -> None:
    """Run PageRank on the follow graph to convergence, resuming any interrupted run, and save the ranks."""
    follows = load(spark, data_dir, "follow_edges")
    save_table(
        ranks.rank_until_converged(follows, table_folder, tolerance), table_folder
    )


def refresh_ranks(spark: SparkSession, data_dir: str, table_folder: str) -> None:
    """Incrementally update a rank table from the follow graph; the first run is a full computation."""
    is_first_run = ranks.rank_table(spark, table_folder).last_label() is None
    job = ranks.store_ranks if is_first_run else ranks.refresh_ranks
    job(load(spark, data_dir, "follow_edges"), table_folder)


def shard_users(
    spark: SparkSession,
    data_dir: str,
    table_folder: str,
    n_shards: int = N_SHARDS,
    slack: float = BALANCE_TOLERANCE,
) -> None:
    """Assign all users to balanced store shards, minimizing cross-shard follow edges."""
    save_table(
        assign_shards(load(spark, data_dir, "follow_edges"), n_shards, slack),
        table_folder,
    )


def _open_stores(
    spark: SparkSession, data_dir: str, sources: str, keyed_folder: str = ""
) -> Stores:
    exports = Stores.load(spark, data_dir, _load_sources(spark, sources))
    return (
        Stores(exports.read, lookups.open_keyed_stores(spark, keyed_folder))
        if keyed_folder
        else exports
    )


def key_stores(
    spark: SparkSession, data_dir: str, keyed_folder: str, sources: str = ""
) -> None:
    """Write accounts, follows, profiles and posts keyed by user id so that lookups avoid full scans."""
    lookups.write_keyed_stores(_open_stores(spark, data_dir, sources), keyed_folder)


def refresh_stores(
    spark: SparkSession,
    changes_dir: str,
    data_dir: str,
    keyed_folder: str,
    sources: str = "",
) -> None:
    """Incrementally update keyed stores from a data directory containing only the changed rows."""
    changed_tables = [
        name
        for name in CHANGE_KEY_COLUMNS
        if exists(spark, table_path(changes_dir, name))
    ]
    if not changed_tables:
        raise FileNotFoundError(
            f"{changes_dir} holds none of {', '.join(CHANGE_KEY_COLUMNS)}"
        )
    changes = {name: load(spark, changes_dir, name) for name in changed_tables}
    lookups.refresh_keyed_stores(
        _open_stores(spark, data_dir, sources), changes, keyed_folder
    )


def look_up(
    spark: SparkSession,
    keyed_folder: str,
    table_folder: str,
    ids: str = "",
    request_folder: str = "",
) -> None:
    """Fetch all records from keyed stores for user ids given as a comma-separated list or in request files."""
    requested_ids = create_small_df(
        spark, [(user_id,) for user_id in ids.split(",") if user_id], "id_param string"
    )
    if request_folder:
        requested_ids = requested_ids.union(
            read_files(spark, request_folder, "site_requests").select("id_param")
        )
    keyed_stores = lookups.open_keyed_stores(spark, keyed_folder, RECORD_LOOKUPS)
    lookups.look_up_records(requested_ids, keyed_stores, table_folder)


def answer_requests(
    spark: SparkSession,
    request_folder: str,
    data_dir: str,
    output_folder: str,
    sources: str = "",
    keyed_folder: str = "",
) -> None:
    """Process a directory of requests against exported or keyed stores and log each outcome."""
    requests = read_files(spark, request_folder, "site_requests")
    site.route_requests(
        requests, _open_stores(spark, data_dir, sources, keyed_folder), output_folder
    )


def stream_requests(
    spark: SparkSession,
    request_folder: str,
    data_dir: str,
    output_folder: str,
    sources: str = "",
    keyed_folder: str = "",
    interval: str = "",
) -> None:
    """Process request files as a stream; without a trigger interval, process the backlog and stop."""
    job = RequestRouter(
        spark,
        output_folder,
        partial(_open_stores, spark, data_dir, sources, keyed_folder),
    )
    job.start(
        read_stream(spark, request_folder, job.source), interval
    ).awaitTermination()


def render_pages(
    spark: SparkSession,
    data_dir: str,
    output_folder: str,
    sources: str = "",
    keyed_folder: str = "",
) -> None:
    """Render and save the full response body for every follower, homepage and timeline request."""
    stores = _open_stores(spark, data_dir, sources, keyed_folder)
    site.render_pages(stores.read("site_requests"), stores, output_folder)


def purge_accounts(
    spark: SparkSession, data_dir: str, output_folder: str, sources: str = ""
) -> None:
    """Copy the stores, excluding the follows, profiles, posts and comments of closed accounts."""
    upkeep.purge_closed_accounts(_open_stores(spark, data_dir, sources), output_folder)


def store_profile_history(
    spark: SparkSession, data_dir: str, table_folder: str
) -> None:
    """Save the change history of each user's name and profile picture."""
    upkeep.store_profile_history(load(spark, data_dir, "profile_cells"), table_folder)


def index_posts(
    spark: SparkSession, data_dir: str, index_folder: str, parsed_folder: str = ""
) -> None:
    """Index the words of all posts, for search-posts; with a table of parsed ones, parse only the new."""
    posts = load(spark, data_dir, "posts")
    if parsed_folder:
        posts = imports.store_documents(posts, parsed_folder)
    upkeep.index_posts(posts, index_folder)


def search_posts(
    spark: SparkSession, input_folder: str, index_folder: str, table_folder: str
) -> None:
    """Find the latest posts containing the search terms of each typed input."""
    inputs = read_files(spark, input_folder, "typed_inputs")
    index = upkeep.post_index(spark, index_folder)
    if index.last_label() is None:
        raise FileNotFoundError(f"{index_folder} holds no index")
    save_table(post_search.search_posts(inputs, index.read()), table_folder)


def run_stream(
    spark: SparkSession,
    job: str,
    input_folder: str,
    job_folder: str,
    data_dir: str = "",
    interval: str = "",
) -> None:
    """Update a table from streamed Parquet files; without a trigger interval, process the backlog and stop."""
    job_class, table_names = STREAMS[job]
    if table_names and not data_dir:
        raise ValueError(f"{job} needs --data-dir for {', '.join(table_names)}")
    stream_job = job_class(
        spark, job_folder, *(load(spark, data_dir, name) for name in table_names)
    )
    stream_job.start(
        read_stream(spark, input_folder, stream_job.source), interval
    ).awaitTermination()


def run_query(
    spark: SparkSession, query: str, data_dir: str, output_folder: str
) -> None:
    """Run a predefined query on a data directory and write the result to a new Parquet directory."""
    discover_queries()[query](spark, data_dir).write.parquet(output_folder)


COMMANDS: dict[str, Callable] = {
    "count-phrases": phrases.count_phrases,
    "validate-counts": validate_counts,
    "load-counts": load_counts,
    "merge-text": merge_text,
    "build-completions": suggestions.build_completions,
    "build-next-words": suggestions.build_next_words,
    "learn-next-words": suggestions.learn_next_words,
    "find-recurring": find_recurring,
    "build-suggestions": suggestions.build_from_text,
    "key-suggestions": key_suggestions,
    "suggest": suggest,
    "purge-suggestions": suggestions.purge_build,
    "count-followers": edge_lists.count_followers,
    "rank-users": ranks.rank_users,
    "settle-ranks": settle_ranks,
    "refresh-ranks": refresh_ranks,
    "shard-users": shard_users,
    "key-stores": key_stores,
    "refresh-stores": refresh_stores,
    "look-up": look_up,
    "answer-requests": answer_requests,
    "stream-requests": stream_requests,
    "render-pages": render_pages,
    "index-posts": index_posts,
    "search-posts": search_posts,
    "import-edges": import_edges,
    "merge-crawl": merge_crawl,
    "import-accounts": import_accounts,
    "import-cells": import_cells,
    "import-posts": import_posts,
    "parse-posts": parse_posts,
    "sync-profiles": sync_profiles,
    "profile-history": store_profile_history,
    "purge-accounts": purge_accounts,
    "stream": run_stream,
    "query": run_query,
}


def _summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    choices_by_param = {
        "job": {name: job for name, (job, _) in STREAMS.items()},
        "query": discover_queries(),
    }
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.name in choices_by_param:
        choices = choices_by_param[parameter.name]
        subparser.add_argument(
            parameter.name,
            choices=choices,
            metavar=parameter.name,
            help="one of those below",
        )
        subparser.epilog = "\n".join(
            f"{name}\n    {_summary(item)}" for name, item in choices.items()
        )
    elif parameter.default is parameter.empty:
        subparser.add_argument(parameter.name)
    elif parameter.annotation is bool:
        subparser.add_argument(option, action="store_true")
    else:
        subparser.add_argument(
            option,
            type=parameter.annotation,
            default=parameter.default,
            help="default: %(default)r",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(prog="kithspark")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_summary(function),
            description=inspect.getdoc(function),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            _add_parameter(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and clean up its scratch directories."""
    arguments = vars(build_parser().parse_args(argv))
    command_name = arguments.pop("command")
    logging.basicConfig()
    logging.getLogger("kithspark").setLevel(logging.INFO)
    spark = build_session(f"kithspark {command_name}")
    with scratch_scope(spark):
        COMMANDS[command_name](spark, **arguments)
