"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve the input schema. The first stage drops null, empty and very short texts; the second
drops duplicates, keeping the smallest id in each group. Long texts are processed in full and packed as
multiple chunks. Extra columns are allowed, and empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession

from kithspark.llm.credentials import redact_secrets
from kithspark.llm.decontamination import drop_contaminated
from kithspark.llm.jaccard import drop_near_duplicates
from kithspark.llm.quality import drop_low_quality
from kithspark.llm.queries import packing_plan
from kithspark.llm.storage import read_table, settle


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outliers for their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group (0.8 Jaccard threshold on five-word shingles)."""
    return drop_near_duplicates(docs, length=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-gram with any item in the data directory's benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets and their associated accounts and addresses with a placeholder."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into 4096-token sequences."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
