"""Temporary overrides of Spark session configuration."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Maps (session, config key) to the original value followed by the active overrides.
_conf_stacks: dict[tuple[SparkSession, str], list[str | None]] = {}
_lock = threading.Lock()


@contextmanager
def holding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. If contexts overlap, the last to exit restores the original.

    Overrides are visible to other threads sharing the session, so they must not affect query results.
    """
    with _lock:
        for name, value in settings.items():
            _conf_stacks.setdefault((spark, name), [spark.conf.get(name, None)]).append(
                value
            )
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _lock:
            for name, value in settings.items():
                stack = _conf_stacks[spark, name]
                del stack[stack.index(value, 1)]
                if len(stack) == 1:
                    del _conf_stacks[spark, name]
                if stack[-1] is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, stack[-1])
