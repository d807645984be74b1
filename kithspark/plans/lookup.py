"""Lookup tables that read only the rows matching a given set of keys."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithspark.plans.scratch import materialize
from kithspark.plans.skew import skew_join

# Maximum number of keys to push down to the source as a filter.
PUSHED_KEYS = 100


def filter_by_keys(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` appears in ``keys``, a materialized single-column DataFrame.

    Small key sets are pushed down as a filter, so a database can use its index and the Parquet reader can
    skip files and pages that cannot match. Larger key sets use a semi join.
    """
    keys = keys.toDF(key).dropna()
    key_values = [value for (value,) in keys.take(PUSHED_KEYS + 1)]
    if len(key_values) <= PUSHED_KEYS:
        return df.filter(F.col(key).isin(key_values))
    return skew_join(df, keys.distinct(), key, "left_semi")


class LookupTable(ABC):
    """A table queried by the values of its ``key`` column. Null keys never match."""

    key: str

    @abstractmethod
    def read(self, keys: DataFrame) -> DataFrame:
        """Return the rows whose key appears in the single column of ``keys``, ignoring duplicate keys.

        ``keys`` should come from materialized data so that Spark can decide by size whether to broadcast it.
        """

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to this table (``inner`` or ``left``). The key must be their only shared column."""
        df = materialize(df)
        return skew_join(df, self.read(df.select(self.key)), self.key, how)

    def _wanted(self, keys: DataFrame) -> DataFrame:
        return keys.toDF(self.key).dropna().distinct()


class Scan(LookupTable):
    """A lookup table that scans a source with any layout and applies ``finish`` to the matching rows only."""

    def __init__(
        self,
        df: DataFrame,
        key: str,
        finish: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.key = key
        self._rows = df
        self._finish = finish or (lambda x: x)

    def whole(self) -> DataFrame:
        """Return the full table, without filtering by key."""
        return self._finish(self._rows)

    def read(self, keys: DataFrame) -> DataFrame:
        return self._finish(filter_by_keys(self._rows, self.key, keys))
