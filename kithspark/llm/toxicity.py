"""Toxicity scoring with a recurrent neural network trained on labelled documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithspark.llm.storage import settle
from kithspark.llm.text_classifier import ClassifierConfig, TextClassifier
from kithspark.llm.words import split_batches
from kithspark.plans.scratch import save_with_metrics


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_label: int = 2000,
    bytes_per_label: int = 4 << 20,
    settings: ClassifierConfig = ClassifierConfig(),
) -> TextClassifier:
    """Train a classifier on ``labels`` (``doc_id``, ``toxic`` as 0 or 1), using text as the only feature.

    The training set is a stratified sample of untruncated texts, ordered by id hash. Sampling stops for
    each label at ``texts_per_label`` texts or once ``bytes_per_label`` is reached. Texts are deduplicated.
    The class prior is estimated from all labels. Rows with a null label or id are ignored, and a
    document with multiple labels is toxic if any of them is.
    """
    labels = labels.dropna(subset=["doc_id", "toxic"])
    labels = labels.groupBy("doc_id").agg(F.expr("max(int(toxic)) > 0 AS toxic"))
    labels, metrics = save_with_metrics(
        settle, labels, n=F.count("*"), n_toxic=F.count_if("toxic")
    )

    def sample_label(label: bool) -> DataFrame:
        return (
            labels.filter(F.col("toxic") == label)
            .orderBy(F.xxhash64("doc_id"))
            .limit(texts_per_label)
        )

    label_window = Window.partitionBy("toxic").orderBy("ticket", "text")
    sample = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(sample_label(True).union(sample_label(False))), "doc_id")
        .groupBy("toxic", "text")
        .agg(F.min(F.xxhash64("doc_id")).alias("ticket"))
        .withColumn(
            "bytes_before",
            F.sum(F.octet_length("text")).over(label_window) - F.octet_length("text"),
        )
        .filter(F.col("bytes_before") < bytes_per_label)
        .toArrow()
        .sort_by([("ticket", "ascending"), ("text", "ascending")])
    )
    prior = (metrics["n_toxic"] + 0.5) / (metrics["n"] + 2)
    return TextClassifier.fit(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), prior, settings
    )


def with_toxicity(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """Add or replace the ``toxicity`` struct column, scoring every window of each text without a shuffle.

    ``score`` is the probability that the text would be labelled toxic. It is derived from the network's
    score for the ``worst_window``, so a single toxic passage is not diluted in a long text. Every row is
    scored: null text is treated as empty, and duplicate rows or texts get the same score. Empty input
    produces empty output.
    """

    @F.arrow_udf("score double, worst_window double")
    def score_texts(texts: pa.Array) -> pa.Array:
        scores = [
            model.score(chunk["text"])
            for chunk in split_batches([pa.record_batch({"text": texts})])
        ]
        return pa.StructArray.from_arrays(
            list(np.concatenate(scores, axis=1)), ["score", "worst_window"]
        )

    return docs.withColumn("toxicity", score_texts("text"))
