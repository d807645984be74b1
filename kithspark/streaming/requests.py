"""Streaming job that computes responses to site requests."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kithspark.jobs.lookups import Stores
from kithspark.jobs.site import REQUEST_LOG_SCHEMA, request_log, route_requests
from kithspark.streaming.job import StreamJob


class RequestRouter(StreamJob):
    """Route requests and write responses to one table per route; ``result`` logs each request's outcome.

    The stores are reopened for each micro-batch so that it sees every completed refresh. Responses are
    upserted, so a retried batch or a late duplicate request overwrites them instead of adding rows.
    """

    source = "site_requests"
    schema = REQUEST_LOG_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, open_stores: Callable[[], Stores]
    ):
        super().__init__(spark, folder)
        self.result = request_log(spark, folder)
        self.open_stores = open_stores

    def apply(self, batch: DataFrame, label: str) -> None:
        # Each route re-reads the batch from the source, because materializing it would persist passwords.
        route_requests(batch, self.open_stores(), self.folder)
