"""Quarantine tables for malformed input, stored alongside the job's output."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithspark.plans.scratch import save_with_metrics
from kithspark.sinks.table import Table


class QuarantineSpec(NamedTuple):
    """Schema and key of a quarantine table. Each run upserts if there is a key and overwrites otherwise."""

    schema: str
    key: tuple[str, ...] = ()


BAD_LINES = QuarantineSpec("file_name string, line string, fault string")
BAD_NUMBERED_LINES = QuarantineSpec(f"line_id bigint, {BAD_LINES.schema}")
BAD_EDGE_CELLS = QuarantineSpec(
    "row_key string, follower string, followee string, fault string"
)
# Posts accumulate across exports, so quarantined posts must too. Keyed by digest because pid may be missing.
BAD_DOCUMENTS = QuarantineSpec(
    "pid bigint, uid bigint, doc string, fault string, digest string", ("digest",)
)
# Passwords are excluded from quarantined requests.
BAD_REQUESTS = QuarantineSpec(
    "req_id bigint, route string, id_param string, requested_at timestamp_ntz, fault string",
    ("req_id",),
)

_log = logging.getLogger(__name__)


class MalformedInputError(ValueError):
    """Raised when a job in strict mode encounters malformed input."""


def quarantine_table(
    spark: SparkSession, output_folder: str, kind: QuarantineSpec
) -> Table:
    """Return the quarantine table for an output directory. It is hidden from readers of the output."""
    return Table(spark, f"{output_folder}/_quarantine", kind.schema, kind.key)


def set_aside(
    parsed: DataFrame, output_folder: str, kind: QuarantineSpec, strict: bool = False
) -> int:
    """Write rows with a non-null ``fault`` to the quarantine table and return their count.

    In strict mode, any such row raises :class:`MalformedInputError` after the quarantine table has
    been written for inspection.
    """
    table = quarantine_table(parsed.sparkSession, output_folder, kind)
    write_fn = table.upsert if kind.key else table.replace
    _, metrics = save_with_metrics(
        write_fn, parsed.filter("fault IS NOT NULL"), n_rows=F.count("*")
    )
    if metrics["n_rows"]:
        message = f"{metrics['n_rows']} faulty input rows are listed in {table.folder}"
        if strict:
            raise MalformedInputError(message)
        _log.info(message)
    return metrics["n_rows"]
