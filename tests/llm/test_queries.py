"""Tests for the built-in corpus reports and the pipeline on sample and empty tables."""

import hashlib
import html
import os
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kithspark.llm import queries, url_filter
from kithspark.llm.storage import read_table, settle
from kithspark.sources.tables import table_path
from tests.llm.corpora import CONFLICTING_COLUMNS, edge_case_texts


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    """Create a data directory with null, empty, long and duplicate texts, null metadata and conflicting columns."""
    data_dir = str(tmp_path_factory.mktemp("odd_corpus"))
    texts_by_id = dict(edge_case_texts())
    ids = list(texts_by_id)
    texts = list(texts_by_id.values())

    def cycle_values(*values) -> list:
        return [values[n % len(values)] for n in range(len(ids))]

    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": cycle_values("en", None),
            "source": cycle_values(None, ""),
        },
        "labels": {
            "doc_id": ids,
            "quality": cycle_values(1, 0, None, 1),
            "toxic": cycle_values(0, 1, None, 0, 0),
        },
        "pages": {
            "page_id": ids,
            "url": cycle_values("http://a.test/", None, ""),
            "html": texts,
        },
        "benchmark": {
            "item_id": [1, 2, 3, 4],
            "text": [None, "", "one two", texts[20]],
        },
    }
    for name, columns in tables.items():
        first_column = next(iter(columns.values()))
        pq.write_table(
            pa.table(columns | dict.fromkeys(CONFLICTING_COLUMNS, first_column)),
            table_path(data_dir, name),
        )
    return data_dir


def digest(separator: str, items) -> str:
    return hashlib.sha256(separator.join(items).encode()).hexdigest()


def assert_valid_packing(pieces: list, texts: dict) -> None:
    """Assert that each token is in exactly one piece and that pieces pack contiguously into few sequences."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILENAME)
    )
    ids_by_doc = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }
    tokens_per_doc = Counter()
    tokens_per_sequence = Counter()
    for piece in sorted(pieces, key=attrgetter("start")):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            tokens_per_doc[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start : piece.start + piece.length], "<u4")
        )
        tokens_per_doc[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=attrgetter("offset")):
        assert (
            piece.offset == tokens_per_sequence[piece.sequence_id]
            and 0 < piece.length <= 4096 - piece.offset
        )
        tokens_per_sequence[piece.sequence_id] += piece.length
    assert tokens_per_doc == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert len(tokens_per_sequence) < tokens_per_sequence.total() / (0.99 * 4096) + 1


def test_page_verdicts_are_exact_with_multi_level_filter_cascade(spark, monkeypatch):
    cascades = []
    original_build = url_filter.build_cascade
    monkeypatch.setattr(
        url_filter,
        "build_cascade",
        lambda *args: cascades.append(original_build(*args)) or cascades[0],
    )
    pages_df = spark.range(60_000).selectExpr(
        "id AS page_id", "concat('http://www.s', id, '.com/en/') AS url"
    )
    blocklist_df = spark.range(0, 90_000, 3).selectExpr(
        "concat('s', id, '.com') AS domain"
    )
    verdicts_df = queries.page_verdicts(pages_df, blocklist_df)
    assert len(cascades[0].levels) > 2
    assert (
        verdicts_df.filter("(verdict = 'block') = (page_id % 3 = 0)").count() == 60_000
    )


def test_pipeline_packs_each_retained_text_once_given_edge_cases_and_duplicates(
    spark, odd_corpus
):
    docs = read_table(spark, odd_corpus, "documents")
    texts, docs = dict(docs.select("doc_id", "text").collect()), docs.union(docs)
    for _, stage in corpus_pipeline.STAGES:
        docs = settle(stage(spark, docs, odd_corpus))
    retained_texts = {row.doc_id: texts[row.doc_id] for row in docs.collect()}
    assert len(set(retained_texts.values())) == len(retained_texts) > 20
    assert min(len(text.split()) for text in retained_texts.values()) >= 20
    assert_valid_packing(docs.collect(), retained_texts)


def test_empty_tables_return_empty_results(spark, sample_dir, tmp_path):
    for name in ("documents", "pages", "labels", "benchmark"):
        empty_table = pq.read_schema(table_path(sample_dir, name)).empty_table()
        pq.write_table(empty_table, table_path(str(tmp_path), name))
    reports = [
        corpus_pipeline.run,
        queries.near_duplicate_classes,
        queries.quality_verdicts,
        queries.packed_documents,
        queries.deduplicated_passages,
        queries.toxicity_scores,
        queries.page_texts,
        queries.benchmark_contamination,
        queries.secret_findings,
        queries.filter_interactions,
        queries.archived_pages,
        queries.top_collocations,
    ]
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda report: report(spark.newSession(), str(tmp_path)).collect(), reports
        )
        assert list(results) == [[]] * len(reports)
