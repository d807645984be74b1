"""Allowing or blocking pages by their URL: a few hand-written rules, then a block list of any length.

The block list meets only the corpus's distinct hosts and, if it names pages, its distinct addresses,
once. What it says about each kind becomes a cascade of Bloom filters, with which every page is judged
exactly where it is read, with no join or shuffle. Everything here is built-in expressions.
"""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithspark.llm.bloom import build_cascade
from kithspark.llm.storage import settle
from kithspark.plans.scratch import save_with_metrics
from kithspark.plans.skew import skew_join

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, ``?`` or ``#``, in lower case; else empty."""
    return _ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def _normalize_host(host: Column) -> Column:
    """A host without user, port and closing dot, none of which may get a page past the list."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def longest_matching_rule(
    host: Column, path: Column, rules: Mapping[str, str]
) -> Column:
    """The longest of the ``host/path`` rules that fits, or null; of equally long ones, a blocking one.

    A rule fits its host and all subdomains, if the path starts with its own.
    """
    fitting = [F.lit(None).cast("string")]
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != "block", rule)
    ):
        domain, slash, rest = rule.partition("/")
        if not slash or rules[rule] not in ("allow", "block"):
            raise ValueError(
                f"a rule maps host/path to allow or block, not {rule!r} to {rules[rule]!r}"
            )
        fits = F.concat(F.lit("."), host).endswith(f".{domain}") & path.startswith(
            slash + rest
        )
        fitting.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*fitting)


def _normalize_address(domain: Column, path: Column) -> Column:
    """A domain and a path without closing slashes, which name no other page."""
    return F.concat(domain, F.rtrim(F.coalesce(path, F.lit("")), F.lit("/")))


def _label_listed_keys(
    keys: DataFrame, entries: DataFrame, separator: str, n_parts: int
) -> DataFrame:
    """Each distinct ``key`` with ``is_listed``: whether up to so many of its parts are an ``entry``.

    The parts are its first ones, or its last ones if their number is negative.
    """
    most = f"least(regexp_count(key, '[{separator}]') + 1, {abs(n_parts)})"
    above = keys.distinct().selectExpr("key", f"explode(sequence(1, {most})) AS n")
    above = above.selectExpr(
        "key", f"substring_index(key, '{separator}', int(sign({n_parts})) * n) AS entry"
    )
    matched = skew_join(
        above, entries.selectExpr("entry", "true AS found"), "entry", "left"
    )
    return matched.groupBy("key").agg(F.expr("count(found) > 0 AS is_listed"))


def _with_block_list_flag(
    rows: DataFrame, block_list: DataFrame, max_cascade_bytes: int
) -> DataFrame:
    """Add ``is_listed`` to rows of ``host`` and ``path``.

    Hosts have a cascade of their own, so that a listed site costs the same however many pages it has.
    """
    path = F.trim("path") if "path" in block_list.columns else F.lit("")
    domain = _normalize_host(_ascii_lower(F.trim("domain")))
    entries = (
        block_list.filter(domain != "")
        .select(_normalize_address(domain, path).alias("entry"))
        .distinct()
    )
    entries, most = save_with_metrics(
        settle,
        entries.withColumn("is_page", F.col("entry").contains("/")),
        labels=F.expr("max(if(is_page, 0, regexp_count(entry, '[.]') + 1))"),
        segments=F.expr("max(if(is_page, regexp_count(entry, '/') + 1, 0))"),
    )
    host = _normalize_host(F.col("host"))
    kinds = [
        (host, entries.filter("NOT is_page"), ".", -(most["labels"] or 0)),
        (
            _normalize_address(host, F.col("path")),
            entries.filter("is_page"),
            "/",
            most["segments"] or 0,
        ),
    ]
    judged = rows.withColumn("is_listed", F.lit(False))
    for key, of_kind, separator, n_parts in kinds:
        if not n_parts:
            continue
        universe = _label_listed_keys(
            rows.select(key.alias("key")), of_kind, separator, n_parts
        )
        cascade = build_cascade(universe, max_cascade_bytes)
        judged = judged.withColumn("key", key)
        if cascade is None:
            judged = skew_join(judged, universe.toDF("key", "found"), "key")
        else:
            judged = judged.withColumn("found", cascade.contains(F.col("key")))
        judged = judged.withColumn("is_listed", F.expr("is_listed OR found")).drop(
            "key", "found"
        )
    return judged


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Mapping[str, str],
    max_cascade_bytes: int = 8 << 20,
) -> DataFrame:
    """Add, or replace, ``host``, ``path``, ``rule``, ``is_listed`` and ``verdict`` for each row's ``url``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``, and the longest that fits decides. Without
    one, a page is blocked if its host is, or lies under, a ``domain`` of the block list. An entry that
    also has a ``path`` lists only that page of that very host, and the pages in the folder of that name.
    A null or malformed URL has an empty host and is allowed; entries that repeat or lack a domain change
    nothing. Every row is kept with its other columns, repeated ones too, and no rows give none.

    The default bound holds some seven million listed hosts that occur in the corpus, and as many listed
    pages. Beyond it they are joined to the pages instead, with the same verdicts.
    """
    url = F.col("url")
    rows = pages.select(
        F.struct("*").alias("page"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    rows = _with_block_list_flag(rows, block_list, max_cascade_bytes)
    rows = rows.withColumn(
        "rule", longest_matching_rule(F.col("host"), F.col("path"), rules)
    )
    blocking = [rule for rule, verdict in rules.items() if verdict == "block"]
    blocked = F.when(F.col("rule").isNull(), F.col("is_listed")).otherwise(
        F.col("rule").isin(blocking)
    )
    page = F.col("page")
    for name in ("host", "path", "rule", "is_listed"):
        page = page.withField(name, F.col(name))
    page = page.withField("verdict", F.when(blocked, "block").otherwise("allow"))
    return rows.select(page.alias("page")).select("page.*")
