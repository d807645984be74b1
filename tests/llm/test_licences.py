"""Tests for licence scanning on a synthetic file tree, and for cosine similarity against a TF-IDF reference."""

import math
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from kithspark.llm.licence_templates import TEMPLATES
from kithspark.llm.licences import LICENCE_KEYWORDS, match_notices, scan_licences
from kithspark.plans.small import create_small_df
from tests.helpers import as_multiset

FILE_SCHEMA = "doc_id bigint, path string, text string"
MIT = "Copyright (c) Ann. All rights reserved.\n\n" + textwrap.fill(
    TEMPLATES["MIT"][-1]
)
PROSE = " ".join(f"word{number}" for number in range(200)) + "."
GPL_HEADER = (
    textwrap.indent(textwrap.fill(TEMPLATES["GPL-2.0"][2]), " * ")
    + "\n *\nint main() {}"
)


def test_in_file_notice_takes_precedence_over_nearest_licence_file(spark):
    cases = [
        ("a/LICENSE", MIT, "MIT", "a/LICENSE", "licence_file"),
        ("a/x.c", None, "MIT", "a/LICENSE", "inherited"),
        ("a/x.c", None, "MIT", "a/LICENSE", "inherited"),
        ("./a//deep/er/y.c", "", "MIT", "a/LICENSE", "inherited"),
        ("a/gpl.c", GPL_HEADER, "GPL-2.0", "a/gpl.c", "notice"),
        (
            "a/license.c",
            "He lost his driving licence in May.",
            "MIT",
            "a/LICENSE",
            "inherited",
        ),
        (
            "a/v/COPYING.txt",
            "Apache License\nVersion 2.0",
            "Apache-2.0",
            "a/v/COPYING.txt",
            "licence_file",
        ),
        ("a/v/z.c", "z", "Apache-2.0", "a/v/COPYING.txt", "inherited"),
        ("a/vv/z.c", "z", "MIT", "a/LICENSE", "inherited"),
        ("a/w/LICENCE", "Ask first.", "Unknown", "a/w/LICENCE", "licence_file"),
        ("a/w/z.c", "z", "Unknown", "a/w/LICENCE", "inherited"),
        (
            "b/long",
            "word\n" * 50_000 + "LICENSED UNDER CC BY-NC 4.0",
            "CC-BY-NC-4.0",
            "b/long",
            "notice",
        ),
        (
            "b/essay",
            f"{PROSE} Released under the MIT licence. {PROSE}",
            "MIT",
            "b/essay",
            "notice",
        ),
        ("b/closed", "All rights reserved.", "Proprietary", "b/closed", "notice"),
        (
            "a/denied",
            "This file is not licensed under the MIT License.",
            "Unknown",
            "a/denied",
            "notice",
        ),
        (
            "a/novel",
            "SPDX-License-Identifier: Madeup-2.0",
            "Unknown",
            "a/novel",
            "notice",
        ),
        (
            "a/strict",
            "Licensed under CC BY-NC-ND 4.0.",
            "CC-BY-NC-ND-4.0",
            "a/strict",
            "notice",
        ),
        (
            "a/later",
            "// SPDX-License-Identifier: GPL-2.0-or-later",
            "GPL-2.0",
            "a/later",
            "notice",
        ),
        ("b/z.c", "z", None, None, "none"),
        (None, "z", None, None, "none"),
        (None, MIT, "MIT", None, "notice"),
    ]
    files_df = create_small_df(spark, [(None, *row[:2]) for row in cases], FILE_SCHEMA)
    files_df = files_df.withColumns(
        dict.fromkeys(["licence", "directory", "file", "notices"], F.lit(1))
    )
    result_df = scan_licences(files_df).select(
        "path", "licence", "evidence_path", "origin"
    )
    assert as_multiset(result_df) == as_multiset(
        (path, *expected) for path, _, *expected in cases
    )


def test_licence_without_templates_is_classified_as_unknown(spark):
    held_out = "SSPL-1.0 Elastic-2.0 EPL-2.0 AGPL-3.0 GPL-2.0 CC-BY-NC-4.0 CC-BY-NC-ND-4.0".split()
    rows = [(1, f"a/{name}", text) for name in held_out for text in TEMPLATES[name][:2]]
    files_df = create_small_df(spark, [*rows, (0, "a/LICENSE", MIT)], FILE_SCHEMA)
    known_templates = {
        name: texts for name, texts in TEMPLATES.items() if name not in held_out
    }
    result_df = scan_licences(files_df, templates=known_templates).select("licence")
    assert as_multiset(result_df) == {("MIT",): 1, ("Unknown",): len(rows)}


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(create_small_df(spark, [], FILE_SCHEMA)).collect() == []


def test_cosine_similarity_matches_tfidf_reference(spark):
    def count_terms(text: str) -> Counter:
        words = re.findall(r"[^\W_]+", text.lower())
        return Counter([*words, *pairwise(words)])

    doc_freq = Counter(
        term
        for texts in TEMPLATES.values()
        for term in set().union(*map(count_terms, texts))
    )

    def compute_unit_vector(text: str) -> Counter:
        max_idf = 1 + math.log(len(TEMPLATES))
        idf = {term: 1 + math.log(len(TEMPLATES) / n) for term, n in doc_freq.items()}
        weights = {
            term: (1 + math.log(n)) * idf.get(term, max_idf)
            for term, n in count_terms(text).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    templates = [
        (name, text.lower()) for name, texts in TEMPLATES.items() for text in texts
    ]
    assert all(
        any(keyword in text for keyword in LICENCE_KEYWORDS) for _, text in templates
    )
    notices = [f"note: {text} thanks, thanks" for _, text in templates]
    matches = match_notices(
        create_small_df(spark, list(enumerate(notices)), "notice int, text string")
    ).collect()
    for row, notice, (name, text) in zip(
        sorted(matches), notices, templates, strict=True
    ):
        cosine = sum(
            weight * compute_unit_vector(notice)[term]
            for term, weight in compute_unit_vector(text).items()
        )
        assert (row.licence, row.cosine) == (name, pytest.approx(cosine, abs=1e-6))
