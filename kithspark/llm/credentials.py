"""Detect secrets in text, including multi-part credentials.

Patterns match *strong* spans, which are always reported, and *weak* candidates such as a possible account
name, a high-entropy string or a host, which are harmless in isolation. An interval join reports a weak
candidate only if a complementary match is nearby in the same scope: an identifier or endpoint for a
secret, or a secret for the other two. A scope ends at a blank line or a ``[section]`` heading.
High-entropy strings inside URLs are treated as IDs and skipped, as they would otherwise pair with the host.

Offsets are in code points, with exclusive ends. Null text is treated as empty. Every row, including
duplicates and rows with a null ID, gets a result based on its full text, whatever other columns it has.
Empty input produces empty output.
"""

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithspark.llm.corpus import (
    DOC_KEY_TYPE,
    select_keyed_texts,
    merge_spans,
    join_findings,
    replace_text,
)
from kithspark.llm.storage import settle
from kithspark.llm.words import split_batches
from kithspark.plans.skew import skew_join


class CredentialPattern(NamedTuple):
    """A regex for one kind of credential component. The span is its capture group, or else the whole match.

    Matches are leftmost and non-overlapping; those that fail the length or entropy check are then dropped.
    Patterns must use syntax supported by both Python and RE2.
    """

    name: str
    role: str
    pattern: str
    min_length: int = 1
    is_random: bool = False


def _assignment_pattern(name_pattern: str, value_pattern: str) -> str:
    case_insensitive_names = re.sub(
        "[a-z]", lambda letter: f"[{letter[0]}{letter[0].upper()}]", name_pattern
    )
    return rf"""(?:{case_insensitive_names})["']?\x20*[:=]\x20*["']?({value_pattern})"""


STRONG_PATTERNS = (
    CredentialPattern(
        "assign",
        "secret",
        _assignment_pattern(
            "password|passwd|secret|token|api_?key", "[A-Za-z0-9+/_.=-]+"
        ),
        6,
    ),
    CredentialPattern("access", "identifier", r"AKIA[A-Z0-9]{16,}"),
    CredentialPattern("hex", "secret", r"[0-9a-f]{24,}"),
)
WEAK_PATTERNS = (
    CredentialPattern(
        "account",
        "identifier",
        _assignment_pattern("user_?name|user|login|(?:client|key)_?id", r"[\w.@-]+"),
        2,
    ),
    CredentialPattern("session_access", "identifier", r"\bASIA[A-Z0-9]{16}\b"),
    CredentialPattern(
        "url_user", "identifier", r"://([^\x00-\x20:/@]+):[^\x00-\x20/@]+@"
    ),
    CredentialPattern(
        "url_password", "secret", r"://[^\x00-\x20:/@]*:([^\x00-\x20/@]+)@"
    ),
    CredentialPattern(
        "passphrase",
        "secret",
        _assignment_pattern(
            "password|passwd|passphrase|pwd", r"""[^\x00-\x20"',;\[<]+"""
        ),
        4,
    ),
    CredentialPattern(
        "opaque", "secret", r"[A-Za-z0-9+/_-]{32,}={0,2}", is_random=True
    ),
    CredentialPattern(
        "url_host", "endpoint", r"://(?:[^\x00-\x20/@]*@)?([\w.-]*\w(?::[0-9]+)?)"
    ),
    CredentialPattern(
        "host",
        "endpoint",
        _assignment_pattern("host|hostname|server", r"[\w.-]*\w(?::[0-9]+)?"),
        6,
    ),
)
# This order breaks ties between spans with the same start.
CREDENTIAL_PATTERNS = STRONG_PATTERNS + WEAK_PATTERNS

# Minimum Shannon entropy of a key, in bits per character. Long names and paths score lower.
MIN_ENTROPY = 4.2

_SCOPE_END = re.compile(r"\n[ \t\r]*(?=\n|\[[^\]\n]{1,80}\][ \t\r]*\n)")
_URL = re.compile(r"""://[^\x00-\x20"'<>,;]+""")
_MATCH_TYPE = pa.struct(
    {"start": pa.int64(), "kind": pa.int32(), "end": pa.int64(), "scope": pa.int64()}
)
_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


def is_high_entropy(value: str) -> bool:
    """Return whether a string has lowercase letters, uppercase letters, digits and at least ``MIN_ENTROPY``."""
    probabilities = [count / len(value) for count in Counter(value).values()]
    has_all_classes = all(
        re.search(char_class, value) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )
    return (
        has_all_classes and -sum(p * math.log2(p) for p in probabilities) >= MIN_ENTROPY
    )


def find_credential_matches(
    text: str, pattern_ids: list[int], whole_matches: bool = False
) -> list[tuple[int, int, int, int]]:
    """Return ``(start, kind, end, scope)`` for each match of the given patterns.

    ``pattern_ids`` are ascending indices into ``CREDENTIAL_PATTERNS``. A weak candidate fully covered by
    matches of earlier patterns is redundant and is omitted.
    """
    scope_ends = [match.end() for match in _SCOPE_END.finditer(text)]
    covered, matches = bytearray(len(text)), []
    for pattern_id in pattern_ids:
        rule = CREDENTIAL_PATTERNS[pattern_id]
        search_text = (
            _URL.sub(lambda url: " " * len(url[0]), text) if rule.is_random else text
        )
        for match in re.finditer(rule.pattern, search_text, re.ASCII):
            start, end = match.span(match.re.groups)
            if (
                end - start < rule.min_length
                or rule.is_random
                and not is_high_entropy(text[start:end])
            ):
                continue
            if pattern_id < len(STRONG_PATTERNS) or covered.find(0, start, end) >= 0:
                covered[start:end] = b"\1" * (end - start)
                if whole_matches and pattern_id < len(STRONG_PATTERNS):
                    start = match.start()
                matches.append(
                    (start, pattern_id, end, bisect_right(scope_ends, start))
                )
    return matches


def _scan(
    batches: Iterator[pa.RecordBatch], whole_matches: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each text's matches as ``parts``, using RE2 to prefilter the texts and the patterns to run."""
    combined_pattern = "|".join(f"(?:{rule.pattern})" for rule in CREDENTIAL_PATTERNS)
    for chunk in split_batches(batches):
        row_indices = np.flatnonzero(
            pc.match_substring_regex(chunk["text"], combined_pattern).fill_null(False)
        )
        texts = chunk["text"].take(row_indices)
        pattern_masks = np.array(
            [
                pc.match_substring_regex(texts, rule.pattern)
                for rule in CREDENTIAL_PATTERNS
            ]
        ).T
        matches = [[]] * len(chunk)
        for row_index, text, pattern_mask in zip(
            row_indices, texts.to_pylist(), pattern_masks
        ):
            matches[row_index] = find_credential_matches(
                text, np.flatnonzero(pattern_mask).tolist(), whole_matches
            )
        yield pa.record_batch(
            {
                "doc_key": chunk["doc_key"],
                "parts": pa.array(matches, pa.list_(_MATCH_TYPE)),
            }
        )


def _scan_documents(docs: DataFrame, whole_matches: bool = False) -> DataFrame:
    schema = f"doc_key {DOC_KEY_TYPE}, parts array<struct<start: bigint, kind: int, end: bigint, scope: bigint>>"
    return settle(
        select_keyed_texts(docs).mapInArrow(
            partial(_scan, whole_matches=whole_matches), schema
        )
    )


def _select_reported_spans(scanned_df: DataFrame, reach: int) -> DataFrame:
    """Return ``doc_key``, ``kind``, ``start`` and ``end`` of strong matches and linked weak candidates.

    The interval join splits each scope into bins of ``reach`` characters and aggregates the matches that
    overlap a bin into one bounding interval. A candidate's search interval is wider than a bin, so it
    overlaps one of those matches if and only if it overlaps their bounding interval. Each candidate
    therefore joins to one row per bin, however dense the matches are.
    """
    if reach < 1:
        raise ValueError(f"reach must be at least 1, not {reach}")
    matches_df = scanned_df.selectExpr("doc_key", "inline(parts)").distinct()
    is_strong = F.col("kind") < len(STRONG_PATTERNS)
    is_secret = F.col("kind").isin(
        [
            pattern_id
            for pattern_id, rule in enumerate(CREDENTIAL_PATTERNS)
            if rule.role == "secret"
        ]
    )

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        bins_sql = f"sequence(greatest(start - {margin}, 0) div {reach}, (end + {margin}) div {reach})"
        return df.withColumn("cell", F.explode(F.expr(bins_sql)))

    join_keys = ["doc_key", "scope", "cell", "of_secrets"]
    extents = explode_bins(matches_df.withColumn("of_secrets", is_secret), 0).groupBy(
        join_keys
    )
    extents = extents.agg(F.min("start").alias("first"), F.max("end").alias("last"))
    candidates_df = explode_bins(
        matches_df.filter(~is_strong).withColumn("of_secrets", ~is_secret), reach
    )
    linked_df = candidates_df.join(extents, join_keys).filter(
        f"first <= end + {reach} AND start - {reach} <= last"
    )
    span_columns = ["doc_key", "kind", "start", "end"]
    return (
        matches_df.filter(is_strong)
        .select(span_columns)
        .union(linked_df.select(span_columns).distinct())
    )


def find_secrets(
    docs: DataFrame, reach: int = 300, whole_matches: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` of ``kind``, ``start`` and ``end``, sorted by start, then kind.

    Complementary matches are linked if they are at most ``reach`` characters apart. An ``assign`` span
    covers the assigned value or, with ``whole_matches``, the whole assignment including the name.
    """
    scanned_df = _scan_documents(docs, whole_matches)
    names_sql = f"array({', '.join(repr(rule.name) for rule in CREDENTIAL_PATTERNS)})"
    spans = F.expr(
        "transform(sort_array(collect_list(struct(start, kind, end))), "
        f"span -> named_struct('kind', {names_sql}[span.kind], 'start', span.start, 'end', span.end)) AS spans"
    )
    findings_df = (
        _select_reported_spans(scanned_df, reach).groupBy("doc_key").agg(spans)
    )
    return skew_join(
        scanned_df.select("doc_key"), findings_df, "doc_key", "left"
    ).selectExpr(
        "doc_key.doc_id", f"nvl(spans, CAST(array() AS {_SPANS_TYPE})) AS spans"
    )


def redact_secrets(
    docs: DataFrame, reach: int = 300, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Return all documents, replacing the text reported by :func:`find_secrets` with ``placeholder``."""

    @F.arrow_udf("string")
    def redact_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        results = []
        for text, spans in zip(texts.to_pylist(), span_lists.to_pylist()):
            offsets = [
                0,
                *(offset for span in spans or () for offset in span.values()),
                None,
            ]
            results.append(
                text
                and placeholder.join(
                    text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
                )
            )
        return pa.array(results, pa.string())

    joined_df = join_findings(
        docs, merge_spans(_select_reported_spans(_scan_documents(docs), reach)), "left"
    )
    # Only texts with findings are sent to the Python worker.
    redacted_text = redact_spans(F.expr("nvl2(spans, doc.text, NULL)"), "spans")
    return replace_text(joined_df, F.coalesce(redacted_text, "doc.text"))
