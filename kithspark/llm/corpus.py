"""Shared helpers for keying documents and joining operator results (findings) back to them.

*Documents* are rows with an integer ``doc_id``, a ``text`` and any other columns. Operators select only
the columns they need, which avoids name collisions with the others. Findings are keyed by
``doc_key``, a struct of the ID and a hash of the text. It is never null, and rows with the same key are
duplicates that receive the same findings.

Operators scan their input more than once, and a task retried after executor loss must see the same rows
in the same order. Documents should therefore be read directly from files.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithspark.llm.bloom import bloom_filter
from kithspark.llm.storage import settle
from kithspark.plans.scratch import save_with_metrics
from kithspark.plans.skew import skew_join

DOC_KEY_TYPE = "struct<doc_id: bigint, digest: bigint>"
EMPTY_SPANS_SQL = "CAST(array() AS array<struct<start: bigint, end: bigint>>)"

# When the number of findings is in this range, prefilter documents with a Bloom filter (at most 8 MB) before
# the shuffle join. Below it, Spark broadcasts the findings; above it, nearly all documents would pass the filter.
BLOOM_PREFILTER_RANGE = range(10_000, 7_000_000)


def doc_key() -> Column:
    """Return the column expression for a document's ``doc_key``."""
    return F.expr(
        "named_struct('doc_id', bigint(doc_id), 'digest', xxhash64(text)) AS doc_key"
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``doc_key`` and ``text`` of every row."""
    return docs.select(doc_key(), "text")


def join_findings(
    docs: DataFrame, findings: DataFrame, how: str, on: str = "doc_key"
) -> DataFrame:
    """Join documents, nested in a ``doc`` struct, to findings with one row per ``doc_key`` or ``doc_id``."""
    join_key = doc_key() if on == "doc_key" else F.col(on).cast("long").alias(on)
    keyed_docs = docs.select(F.struct("*").alias("doc"), join_key)
    findings, metrics = save_with_metrics(settle, findings, n=F.count("*"))
    if metrics["n"] not in BLOOM_PREFILTER_RANGE:
        return skew_join(keyed_docs, findings, on, how)
    doc_id = F.col("doc_key.doc_id" if on == "doc_key" else on)
    may_match = bloom_filter(findings.select(doc_id.alias("key")), metrics["n"], doc_id)
    joined = skew_join(keyed_docs.filter(may_match), findings, on, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(keyed_docs.filter(~may_match), allowMissingColumns=True)


def semi_join_docs(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_key`` is in ``keys``, which must be distinct."""
    return join_findings(docs, keys.select("doc_key"), "left_semi").select("doc.*")


def anti_join_docs(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_key`` is not in ``keys``, which must be distinct."""
    return join_findings(docs, keys.select("doc_key"), "left_anti").select("doc.*")


def replace_text(joined: DataFrame, text: Column) -> DataFrame:
    """Return the documents from :func:`join_findings` with ``text`` replaced and ``n_chars`` updated if present."""
    doc = F.col("doc").withField("text", F.col("text"))
    doc_schema = joined.schema["doc"].dataType
    if "n_chars" in doc_schema.names:
        new_length = F.length("text").cast(doc_schema["n_chars"].dataType)
        length_if_unchanged = F.when(F.expr("text <=> doc.text"), F.col("doc.n_chars"))
        doc = doc.withField("n_chars", length_if_unchanged.otherwise(new_length))
    return (
        joined.select("doc", text.alias("text"))
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``(start, end)`` intervals into a sorted ``spans`` array per ``doc_key``."""
    window = Window.partitionBy("doc_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.select("doc_key", "start", "end")
        .distinct()
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(window))
        .groupBy("doc_key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
