"""Tests for secret scanning. All keys, passwords and addresses are fake."""

import random

from kithspark.llm import credentials
from kithspark.llm.credentials import (
    CREDENTIAL_PATTERNS,
    STRONG_PATTERNS,
    find_secrets,
    redact_secrets,
)
from tests.helpers import as_multiset
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, edge_case_texts

FAKE_ACCESS_KEY = "AKIA" + "MADEUPFORTESTS00"
FAKE_SECRET = "MadeUp4TestsOnly/zQ9xW8vK7jH6gF5dS3cB2nLr1"
HEX_TOKEN = "0123456789abcdef" * 2


def scan_texts(spark, texts, **options) -> list[list[tuple]]:
    rows = sorted(
        find_secrets(
            make_documents_df(spark, list(enumerate(texts))), **options
        ).collect()
    )
    return [[tuple(span) for span in row.spans] for row in rows]


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        f"{FAKE_ACCESS_KEY} and {FAKE_SECRET}": ["access", "opaque"],
        FAKE_SECRET: [],
        f"{FAKE_ACCESS_KEY}\n\n{FAKE_SECRET}": ["access"],
        f"[a]\n{FAKE_ACCESS_KEY}\n[b]\n{FAKE_SECRET}": ["access"],
        f"{FAKE_ACCESS_KEY}{' ' * 300}{FAKE_SECRET}": ["access", "opaque"],
        f"{FAKE_ACCESS_KEY}{' ' * 301}{FAKE_SECRET}": ["access"],
        f"{FAKE_ACCESS_KEY} {'Long1_name_' * 4}": ["access"],
        "user=ann host=db.example https://example.org": [],
        "user=ann pwd=a!b? host=db.example": ["account", "passphrase", "host"],
        "postgres://ann:a!b@db.example:5432/x": [
            "url_user",
            "url_password",
            "url_host",
        ],
        f"https://videos.example/d/{FAKE_SECRET}/edit": [],
        f"https://api.example/v1 {FAKE_SECRET}": ["url_host", "opaque"],
    }
    assert [[span[0] for span in spans] for spans in scan_texts(spark, cases)] == list(
        cases.values()
    )


def test_spans_match_reference_patterns_and_all_pairs_linking(spark):
    rng = random.Random(10)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        " ",
        "🌿",
        "\n",
        "abc",
        "abcdef",
    ]
    fragments += [
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:-1],
        HEX_TOKEN,
        HEX_TOKEN[:23],
        f" {FAKE_SECRET} ",
        " user=ann ",
        " pwd=a!b? ",
        " " * 15,
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)] + [
        text for _, text in edge_case_texts()
    ]

    def is_credential_pair(candidate, other) -> bool:
        is_secret = [
            CREDENTIAL_PATTERNS[kind].role == "secret"
            for _, kind, _, _ in (candidate, other)
        ]
        return (
            sum(is_secret) == 1
            and candidate[3] == other[3]
            and max(candidate[0] - other[2], other[0] - candidate[2]) <= 20
        )

    for text, spans in zip(texts, scan_texts(spark, texts, reach=20), strict=True):
        assert [
            s for s in spans if s[0] in ("assign", "access", "hex")
        ] == brute_force.find_high_confidence_secrets(text)
        matches = sorted(
            credentials.find_credential_matches(
                text or "", list(range(len(CREDENTIAL_PATTERNS)))
            )
        )
        expected = [
            m
            for m in matches
            if m[1] < len(STRONG_PATTERNS)
            or any(is_credential_pair(m, other) for other in matches)
        ]
        assert spans == [
            (CREDENTIAL_PATTERNS[kind].name, start, end)
            for start, kind, end, _ in expected
        ]


def test_redaction_removes_all_secrets_and_preserves_other_text(spark):
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "user=ann"),
        (5, f"https://videos.example/d/{FAKE_SECRET}/edit"),
    ]
    secret_text = f'é token = "{HEX_TOKEN}" {FAKE_ACCESS_KEY}'
    redacted_text = 'é token = "[REDACTED]" [REDACTED]'
    redacted_df = redact_secrets(
        make_documents_df(
            spark,
            [*clean_rows, (4, secret_text), (4, secret_text), (None, secret_text)],
        )
    )
    assert as_multiset(redacted_df) == as_multiset(
        make_documents_df(
            spark,
            [
                *clean_rows,
                (4, redacted_text),
                (4, redacted_text),
                (None, redacted_text),
            ],
        )
    )
    assert find_secrets(redacted_df).filter("size(spans) > 0").isEmpty()


def test_whole_match_includes_assignment_name_and_validates_value(spark):
    texts = [f'🌿 Token = "{HEX_TOKEN}"', "password = short", f"x {FAKE_ACCESS_KEY}"]
    expected = [[("assign", 2, 43), ("hex", 11, 43)], [], [("access", 2, 22)]]
    assert scan_texts(spark, texts, whole_matches=True) == expected
