"""Small test tables covering edge cases: nulls, duplicates, ties, hot keys and malformed text.

All data is synthetic, including the passwords and the corrupted text.
"""

import json
import random
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from kithspark.sources.tables import SCHEMAS, table_path

_random = random.Random(11)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

USERS = [*range(-2, 70), 2**40, 2**63 - 1, -(2**63)]
WORDS = "a an and ant ants anthem antler any apple it it's its the then there these they o'c'd z".split()
NAMES = [
    "Ann",
    "ann",
    "Ann  Lee",
    " Bo ",
    "Émile",
    "Жул",
    "🌿 x",
    "￮",
    'q"\\\t',
    "",
    "Unauthorized",
    None,
]
PICTURES = ["a.png", "b.png", "", None]
# User 500 has no account.
EDGE_CASE_COMMENTS = r""" {"x": 1.50, "comments" : [ {"uid":500}, {"uid": 10, "n": 1e2}, {"uid":"500"},
    {"uid":500.0}, "{\"uid\":500}", "\u007b}", null, [{"uid":500}], {"uid":500,"a":"]"}, {}, {"uid":7},
    {"uid":9223372036854775808}, {"a":{"uid":500},"uid":10} ], "app": {"comments": [{"uid":500}]}}"""
# This local time falls in the DST gap in New York, the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)


def _random_timestamp() -> datetime:
    return datetime(2025, 5, 5) + timedelta(
        days=_random.randrange(40), hours=_random.choice([0, 12])
    )


def _random_sentence(length: int) -> str:
    return " ".join(_random.choices(WORDS, weights=range(len(WORDS), 0, -1), k=length))


def _with_duplicates(rows: list[tuple]) -> list[tuple]:
    rows = rows + _random.sample(rows, len(rows) // 8) + [rows[0]] * 35
    return _random.sample(rows, len(rows))


def _number_lines(lines: list[str]) -> list[tuple]:
    return [
        (line_number, f"file-{line_number % 3}.txt", line)
        for line_number, line in enumerate(lines)
    ]


def _accounts() -> list[tuple]:
    user_ids = [7, *(user for user in USERS if user % 9), *_random.sample(USERS, 15)]
    return _with_duplicates(
        [
            (
                user,
                _random.choice(["pw", "pw", "", None]),
                _random.choice(NAMES),
                _random.choice(PICTURES),
            )
            for user in user_ids
        ]
    )


def _follow_pairs() -> list[tuple]:
    pairs = [(user, 7) for user in USERS[5:60]]
    pairs += [tuple(_random.choices(USERS, k=2)) for _ in range(170)]
    for hub in (3, 4, 5, 6):
        pairs += [(hub, user) for user in _random.sample(USERS, 50)]
        pairs += [(user, hub) for user in _random.sample(USERS, 20)]
    pairs += [(b, a) for a, b in _random.sample(pairs, 90)]
    pairs += [
        (7, 7),
        (90, 90),
        (91, 92),
        (92, 91),
        (93, 94),
        (None, 7),
        (95, None),
        (None, None),
    ]
    return pairs + list(pairwise([8, 100, 101, 102, 100]))


def _follow_edges() -> list[tuple]:
    rows = [
        (
            *pair,
            None if _random.random() < 0.05 else _random_timestamp(),
            _random_timestamp(),
        )
        for pair in _follow_pairs()
    ]
    week_later = DST_GAP_TIMESTAMP + timedelta(days=7)
    rows += [
        (110, 111, DST_GAP_TIMESTAMP, _random_timestamp()),
        (111, 110, week_later, _random_timestamp()),
    ]
    rows += [
        (112, 113, DST_GAP_TIMESTAMP, _random_timestamp()),
        (113, 112, week_later + timedelta(microseconds=1), _random_timestamp()),
    ]
    return _with_duplicates([*rows, (7, 3, DST_GAP_TIMESTAMP, _random_timestamp())])


def _cells(cell_values: dict[tuple[str, str], object]) -> list[tuple]:
    rows = []
    for (key, qualifier), value in cell_values.items():
        written_at = _random_timestamp()
        rows.append(
            (
                key,
                "data",
                qualifier,
                None if value is None else str(value).encode(),
                written_at,
            )
        )
        if _random.random() < 0.2:
            other_value = _random.choice(
                [None, b"\xff\xfe", b"\xed\xa0\x80", b"", b"007", b"+3", b"3 ", b"u3"]
            )
            rows.append(
                (
                    key,
                    "data",
                    qualifier,
                    other_value,
                    written_at + timedelta(_random.choice([-1, 1])),
                )
            )
        if _random.random() < 0.05:
            rows.append((key, "meta", qualifier, b"1", written_at + timedelta(2)))
            rows.append((key, "data", "note", b"1", written_at + timedelta(2)))
    return _with_duplicates(rows)


def _follow_cells() -> list[tuple]:
    endpoints = (zip(("follower", "followee"), pair) for pair in _follow_pairs())
    return _cells(
        {
            (f"e{edge_id}", qualifier): user
            for edge_id, pair in enumerate(endpoints)
            for qualifier, user in pair
        }
    )


def _profile_cells() -> list[tuple]:
    values = {"name": NAMES, "url": PICTURES}
    keys = [*map(str, USERS[4:]), "007", ""]
    return _cells(
        {
            (key, qualifier): _random.choice(choices)
            for key in keys
            for qualifier, choices in values.items()
        }
    )


def _posts() -> list[tuple]:
    edge_case_times = [
        None,
        "",
        "2025-05-20",
        "2025-05-20T10:00:00Z",
        "2025-02-30 10:00:00",
        "2025-05-20 24:00:00",
    ]
    edge_case_times += [
        str(DST_GAP_TIMESTAMP),
        "2025-03-09 03:00:00",
        "2025-05-20 10:00:00\n",
        "2025-5-1 1:2:3",
    ]
    edge_case_docs = [
        '{"content":"cut',
        "[]",
        "null",
        "",
        '"text"',
        '{"content":"a"} more',
        "{}{}",
        "{},{}",
    ]
    edge_case_docs += [
        "{}",
        ' {"content":5,"image":{},"comments":"[1]"} ',
        '{"content":null,"comments":[0]}',
    ]
    rows = []
    for pid in _random.sample(range(1000), 260):
        body = {
            "content": f"{_random_sentence(6)} <ref\r\n{_random_sentence(3)}> é",
            "image": "é.png",
        }
        body["comments"] = [{"uid": 1, "content": "not the post's own"}] * (pid % 3)
        rows.append(
            (
                pid,
                _random.choice([3, 3, 3, 7, 200, None, *_random.sample(USERS[:40], 4)]),
                (
                    _random.choice(edge_case_times)
                    if pid % 4 == 0
                    else str(_random_timestamp())
                ),
                _random.choice(edge_case_docs) if pid % 5 == 0 else json.dumps(body),
                _random_timestamp(),
            )
        )
    commented_posts = [
        (1000 + n, uid, None, EDGE_CASE_COMMENTS, DST_GAP_TIMESTAMP)
        for n, uid in enumerate([7, None, 200])
    ]
    return _with_duplicates(rows) + commented_posts * 2


def _site_requests() -> list[tuple]:
    edge_case_ids = [
        None,
        "",
        "07",
        "+7",
        "7 ",
        "7\n",
        "-0",
        "7.0",
        "٧",
        "9" * 20,
        "' OR '1'='1",
        "200",
        "500",
    ]
    routes = ["login", "followers", "homepage", "timeline", "recommendation"]
    requests = [
        (route, raw_id, _random_timestamp())
        for route in routes
        for raw_id in [*map(str, USERS), *edge_case_ids]
    ]
    requests += [
        (route, "7", _random_timestamp()) for route in ["", "Login", "settings"]
    ]
    requests += [
        ("timeline", raw_id, _random_timestamp())
        for raw_id in "7" * 30 + "4" * 30 + "5" * 3
    ]
    requests += [("timeline", "7", DST_GAP_TIMESTAMP + timedelta(milliseconds=900))]
    requests += [
        ("login", raw_id, DST_GAP_TIMESTAMP + timedelta(seconds=50 * n))
        for raw_id in "7x"
        for n in range(40)
    ]
    passwords = ["pw", "pw", "PW", "pw ", "", None]
    return _with_duplicates(
        [
            (
                request_id,
                route,
                raw_id,
                _random.choice(passwords),
                requested_at,
                _random_timestamp(),
            )
            for request_id, (route, raw_id, requested_at) in enumerate(requests)
        ]
    )


def _edge_lines() -> list[tuple]:
    lines = [f"{a}\t{b}" for a, b in _follow_pairs()] + ["1\t7"] * 30
    lines += [
        "",
        "# note",
        "\t",
        "1\t",
        "\t1",
        "1\t7\t",
        "1\t7\tx",
        "01\t07",
        "1\t7 ",
        '"1\t7"',
        "1\t\t7",
    ]
    return _number_lines(
        ["\ufeff1\t2", *lines, "\ufeff1\t3", f"1\t{'9' * 18}", f"1\t{'9' * 19}", "١\t2"]
    )


def _corpus() -> list[str]:
    lines = [_random_sentence(_random.randrange(12)) for _ in range(120)] + [
        "the ant and the apple then"
    ] * 12
    lines += [
        "",
        " \t ",
        "42",
        'A <ref name="x">b</ref> c',
        "</refa<ref/?<refB?'>",
        "<REF>x</REF> <ref open",
    ]
    return [
        *lines,
        "see HTTP://x.y/z?q=1, now",
        "a''b it's 'x o'c'd it’s",
        "éa bé İt Kit",
        _random_sentence(900),
    ]


def _phrase_count_lines() -> list[tuple]:
    lengths = [1] * 40 + [2] * 200 + [3] * 200 + [4] * 60 + [5] * 40 + [6] * 5
    lines = [
        f"{_random_sentence(length)}\t{_random.choice([0, 1, 2, 3, 3, 6, 60])}"
        for length in lengths
    ]
    lines += [
        "the ant and the apple\t9",
        "a an\t999999999999",
        "a an\t999999999999",
        "🌿é🌿\t2",
        "Ant\t007\tx",
    ]
    lines += ["q r\t3", f"q s\t{3 * 2**24 - 3}", '"a\t4', "anvil\t0"]
    lines += [
        "",
        "no tab",
        "\t3",
        " a\t3",
        "a \t3",
        "a  b\t3",
        "a\t",
        "a\t-1",
        "a\t1.5",
        "a\t3 ",
        "a\t٣",
    ]
    return _number_lines([*lines, "a\t1234567890123", "a\t3 "])


def _typed_inputs() -> list[tuple]:
    texts = [_random_sentence(5)[: _random.randrange(1, 25)] for _ in range(200)] + [
        "a"
    ] * 30
    texts += [
        None,
        "",
        " ",
        "42",
        "THE ",
        "the ant and the ",
        "qq the  ",
        "an\t",
        "http://a.b/an",
        "the an!",
    ]
    texts += [
        "anx",
        "atn",
        "aple",
        "appple",
        "xnthem",
        "anthemx",
        "nthem",
        "qqqq",
        "it'x",
    ]
    return [
        (input_id, _random.choice([None, 3, 3, 7, 55]), text, _random_timestamp())
        for input_id, text in enumerate(texts)
    ]


def _documents() -> list[tuple]:
    texts = [
        _random.choice(["\n", "\r", "\r\n"]).join(_random.choices(_corpus(), k=4))
        for _ in range(20)
    ]
    return list(enumerate([*texts, texts[0], None, "", "a <ref\nb> c", "a b\na b"]))


ROWS = {
    "accounts": _accounts(),
    "follow_edges": _follow_edges(),
    "follow_cells": _follow_cells(),
    "profile_cells": _profile_cells(),
    "posts": _posts(),
    "site_requests": _site_requests(),
    "edge_lines": _edge_lines(),
    "corpus_lines": [(*row, _random_timestamp()) for row in _number_lines(_corpus())]
    + [(999, "x.txt", "7", DST_GAP_TIMESTAMP)],
    "phrase_count_lines": _phrase_count_lines(),
    "typed_inputs": _typed_inputs(),
    "documents": _documents(),
}


def write_file(path: str | Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_data_dir(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to a data directory. Tables missing from ``tables`` are written empty."""
    for table_name in SCHEMAS:
        write_file(
            table_path(str(data_dir), table_name),
            table_name,
            tables.get(table_name, []),
        )
    return str(data_dir)
