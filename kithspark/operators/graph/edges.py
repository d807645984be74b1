"""Build clean edge sets from raw follow rows, which may contain duplicates and null endpoints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGE_KEY = ["follower", "followee"]


def filter_valid_edges(follows: DataFrame, self_follows: bool = True) -> DataFrame:
    """Drop rows with a null endpoint, and optionally self-follows. Duplicates are kept."""
    valid_rows = follows.filter("follower IS NOT NULL AND followee IS NOT NULL")
    return valid_rows if self_follows else valid_rows.filter("follower != followee")


def distinct_edges(follows: DataFrame, self_follows: bool = True) -> DataFrame:
    """Return the distinct (``follower``, ``followee``) pairs."""
    return filter_valid_edges(follows, self_follows).select(*EDGE_KEY).distinct()


def count_edge_copies(follows: DataFrame) -> DataFrame:
    """Return each distinct edge with its row count as ``copies``."""
    return (
        filter_valid_edges(follows).groupBy(*EDGE_KEY).agg(F.count("*").alias("copies"))
    )


def earliest_dated_edges(follows: DataFrame, self_follows: bool = True) -> DataFrame:
    """Deduplicate edges to their earliest ``followed_at``, dropping those with no timestamp."""
    dated_rows = filter_valid_edges(follows, self_follows).filter(
        "followed_at IS NOT NULL"
    )
    return dated_rows.groupBy(*EDGE_KEY).agg(F.min("followed_at").alias("followed_at"))


def undirected_edges(follows: DataFrame, self_follows: bool = True) -> DataFrame:
    """Return one row per undirected edge as (``low``, ``high``) ids, with a flag for each follow direction."""
    return (
        filter_valid_edges(follows, self_follows)
        .groupBy(F.least(*EDGE_KEY).alias("low"), F.greatest(*EDGE_KEY).alias("high"))
        .agg(
            F.expr("bool_or(follower <= followee) AS low_follows"),
            F.expr("bool_or(follower > followee) AS high_follows"),
        )
    )


def mutual_edges(follows: DataFrame) -> DataFrame:
    """Return one (``low``, ``high``) row per pair of distinct users who follow each other."""
    return (
        undirected_edges(follows)
        .filter("low_follows AND high_follows")
        .select("low", "high")
    )


def to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    """Expand each (``low``, ``high``) pair into an edge in each direction, emitting self-loops once."""
    return pairs.selectExpr("""inline(array_distinct(array(
            struct(low AS follower, high AS followee), struct(high AS follower, low AS followee)
        )))""")
