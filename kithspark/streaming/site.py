"""Streaming jobs that maintain the site's login results, timelines and profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithspark.operators.graph.edges import distinct_edges
from kithspark.operators.site.accounts import check_login_requests
from kithspark.operators.site.feeds import (
    filter_authored_posts,
    fan_out_posts,
    rank_timeline_posts,
    scale_tasks_for_fanout,
)
from kithspark.plans.parallel import scale_tasks_for_rows
from kithspark.plans.scratch import materialize
from kithspark.plans.skew import skew_join
from kithspark.sources.cells import (
    HAS_PROFILE,
    PROFILE_CELL_COLUMNS,
    pivot_latest_cells,
)
from kithspark.streaming.job import StreamJob


class _LoginJob(StreamJob):
    """Base class for jobs that check a stream of requests against a static accounts table."""

    source = "site_requests"

    def __init__(self, spark: SparkSession, folder: str, accounts: DataFrame):
        super().__init__(spark, folder)
        self.accounts = accounts


class LoginChecks(_LoginJob):
    """Write one response per login request, however late duplicates arrive. Passwords are not stored."""

    schema = "req_id bigint, requested_at timestamp_ntz, matched boolean, name string, profile string"

    def apply(self, batch: DataFrame, label: str) -> None:
        self.result.append_new(
            check_login_requests(batch, self.accounts), "req_id", label
        )


class FailedLoginAlerts(_LoginJob):
    """Detect bursts of failed logins per id and sliding window. Passwords are not stored."""

    schema = (
        "id_param string, window_start timestamp_ntz, attempts bigint, failures bigint"
    )
    key = ("id_param", "window_start")
    duration, slide = "10 minutes", "5 minutes"
    min_failures = 5

    def apply(self, batch: DataFrame, label: str) -> None:
        login_results = check_login_requests(
            batch.filter("id_param IS NOT NULL"), self.accounts
        )
        schema = "req_id bigint, id_param string, requested_at timestamp_ntz, matched boolean"
        logins_table = self.table("logins", schema)
        window = F.window("requested_at", self.duration, self.slide)
        increments = (
            logins_table.append_new(login_results, "req_id", label)
            .groupBy("id_param", window["start"].alias("window_start"))
            .agg(
                F.count("*").alias("attempts"),
                F.count_if(~F.col("matched")).alias("failures"),
            )
        )
        totals = self.table("windows", self.schema, *self.key).accumulate(
            increments, label
        )
        self.result.upsert(totals.filter(F.col("failures") >= self.min_failures), label)


class Timelines(StreamJob):
    """Maintain each reader's timeline from a stream of posts and a static follow graph.

    No deduplication state is needed: a duplicate post is either still in a timeline or too old to enter it.
    """

    source = "posts"
    schema = "reader bigint, pos bigint, pid bigint, uid bigint, posted string"
    key = ("reader",)

    def __init__(self, spark: SparkSession, folder: str, follows: DataFrame):
        super().__init__(spark, folder)
        self.follows = follows
        self._n_follows = follows.count()

    def apply(self, batch: DataFrame, label: str) -> None:
        posts = materialize(filter_authored_posts(batch).distinct())
        authors = posts.selectExpr("uid AS followee").distinct()
        with scale_tasks_for_rows(self.follows.sparkSession, self._n_follows):
            edges = materialize(
                distinct_edges(
                    skew_join(self.follows, authors, "followee", "left_semi")
                )
            )
        with scale_tasks_for_fanout(edges, posts):
            timelines = rank_timeline_posts(fan_out_posts(edges, posts))
            if self.result.last_label() is not None:
                new_entries = materialize(timelines)
                all_entries = new_entries.union(self.result.read(matching=new_entries))
                timelines = rank_timeline_posts(all_entries.drop("pos").distinct())
            self.result.upsert(timelines, label)


class Profiles(StreamJob):
    """Maintain the current user profiles from a stream of cell writes and deletions."""

    source = "profile_cells"
    schema = "row_key string, name string, profile string, updated_at timestamp_ntz"
    key = ("row_key",)
    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return pivot_latest_cells(stream, PROFILE_CELL_COLUMNS).withColumnRenamed(
            "written_at", "updated_at"
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        updates = materialize(batch)
        self.result.upsert(
            updates.filter(HAS_PROFILE),
            label,
            clear=updates.filter(f"NOT ({HAS_PROFILE})"),
        )
