"""Predefined report queries that run the corpus operators on full tables in a data directory.

Large values, such as a text or its token ids, are reported as digests.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithspark.llm import web_archives
from kithspark.llm.collocations import find_collocations, rank_collocations
from kithspark.llm.credentials import STRONG_PATTERNS, find_secrets
from kithspark.llm.decontamination import benchmark_overlap
from kithspark.llm.filter_audit import audit_filters
from kithspark.llm.jaccard import JaccardJoin
from kithspark.llm.licences import scan_licences
from kithspark.llm.main_text import with_main_text
from kithspark.llm.packing import pack
from kithspark.llm.quality import evaluate_quality
from kithspark.llm.storage import read_table, settle
from kithspark.llm.substrings import find_repeated_passages
from kithspark.llm.text_tries import find_exact_duplicates
from kithspark.llm.tokens import tokenize_into_pieces, with_token_ids
from kithspark.llm.toxicity import train_toxicity, with_toxicity
from kithspark.llm.url_filter import classify_urls
from kithspark.plans.scratch import new_scratch_path

TOKENIZER_FILENAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 4096
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

_HOLDOUT_CONDITION = "crc32(binary(string(doc_id))) % 5 = 0"


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively by a Jaccard similarity of at least 0.85 on four-word shingles."""
    jaccard_join = JaccardJoin(
        read_table(spark, data_dir, "documents"), length=4, threshold=0.85
    )
    return jaccard_join.classes().select("doc_id", "n_shingles", "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is too short, too repetitive or an outlier within its source."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids.

    Only lengths and checksums are shuffled; the few documents split during packing are re-tokenized.
    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )
    tokenizer_args = (tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS)
    checksum = {"ids_crc32": F.crc32("ids")}
    plan = settle(
        pack(
            tokenize_into_pieces(docs, *tokenizer_args)
            .withColumns(checksum)
            .drop("ids"),
            SEQUENCE_TOKENS,
        )
    )
    split_segments = with_token_ids(
        plan.filter("is_cut"), docs, *tokenizer_args
    ).withColumns(checksum)
    columns = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    return (
        plan.filter("NOT is_cut")
        .select(*columns)
        .union(split_segments.select(*columns))
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens with little padding."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 20-word span that duplicates an earlier one, and hash the remaining text."""
    deduplicated = find_repeated_passages(
        read_table(spark, data_dir, "documents"), window=20
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.expr("nvl(text, '')"), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding 20% out of training for evaluation."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(f"NOT {_HOLDOUT_CONDITION}")
    )
    return with_toxicity(docs, model).selectExpr(
        "doc_id",
        f"{_HOLDOUT_CONDITION} AS held_out",
        "toxicity.score",
        "int(toxicity.score >= 0.5) AS predicted",
        "toxicity.worst_window",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, removing boilerplate."""
    pages = with_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the words covered by benchmark 10-grams and the benchmark items matched."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return benchmark_overlap(docs, benchmark, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def file_licences(files: DataFrame) -> DataFrame:
    """Resolve each file's licence, falling back to the nearest ancestor's. Licence files are excluded."""
    return scan_licences(files).filter("origin != 'licence_file'")


def page_verdicts(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, falling back to the blocklist."""
    classified = classify_urls(pages.select("page_id", "url"), blocklist, URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict", "is_listed")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secret spans in each document, and hash the findings from strong (standalone) patterns."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    strong_kinds = tuple(pattern.name for pattern in STRONG_PATTERNS)
    return find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{name}'))) AS n_{name}"
            for name in strong_kinds
        ),
        f"sha2({format_spans_sql(f'filter(spans, s -> s.kind IN {strong_kinds})')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, good and toxic documents removed per language, for every ordering of five filters.

    The filters reject short (A), repetitive (B), uppercase-heavy (C), symbol-containing (D) and duplicate (E) texts.
    """
    docs = read_table(spark, data_dir, "documents")
    text = F.expr("nvl(text, '')")
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)
    filters = {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)).cast("long")
        < 80 * F.size(words).cast("long"),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long")
        > 10 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
        "E": find_exact_duplicates(docs),
    }
    labels = read_table(spark, data_dir, "labels")
    label_flags = labels.selectExpr(
        "doc_id", "quality = 1 AS good", "toxic = 1 AS toxic"
    )
    report = audit_filters(docs, filters, F.expr("nvl(lang, '')"), label_flags)
    return report.select(*report.drop("filter").columns, "filter")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, deduplicating large payloads, then read back and hash the records."""
    pages = read_table(spark, data_dir, "pages")
    archives = web_archives.write_archives(pages, new_scratch_path(spark, "archives"))
    records = web_archives.read_records(web_archives.read_index(archives)).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "if(fault IS NULL, record_type, raise_error(fault)) AS record_type",
        "record_id",
        "original_id",
    )
    resolved = web_archives.resolve_revisits(records, "payload_bytes", "payload_digest")
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, with phrase and constituent counts."""
    collocations = find_collocations(
        read_table(spark, data_dir, "documents"), F.expr("nvl(lang, 'und')")
    )
    return (
        rank_collocations(collocations)
        .filter("rank <= 2000")
        .selectExpr(
            "part AS lang",
            "rank",
            "phrase",
            "count AS a",
            "left_count AS l",
            "right_count AS r",
            "part_words AS n",
            "score",
        )
    )
