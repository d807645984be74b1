"""Word embeddings and similarity search based on co-occurrence counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithspark.operators.text.phrases import count_cooccurrences, word_counts
from kithspark.operators.text.suggestions import DEFAULT_TOP_K
from kithspark.operators.vectors.factorization import factorize
from kithspark.operators.vectors.search import best_matches
from kithspark.plans.scratch import materialize_all
from kithspark.plans.skew import skew_join

# Broadcast the word counts up to this vocabulary size to avoid shuffling the pairs twice.
MAX_BROADCAST_WORDS = 1_000_000


def word_vectors(
    lines: DataFrame, size: int = 16, window_size: int = 2, iterations: int = 3
) -> DataFrame:
    """Compute a unit-length ``vector`` for every ``word`` with at least one co-occurrence, however rare.

    Factorizes the pointwise mutual information (PMI) of words at most ``window_size`` apart, as
    word2vec does implicitly (Levy and Goldberg, 2014). The PMI is smoothed with ``log1p`` to stay positive.
    Spark's ``Word2Vec`` holds the full vocabulary in every process, whereas here it stays distributed.
    """
    pairs, counts = materialize_all(
        count_cooccurrences(lines, window_size), word_counts(lines)
    )
    # Expected co-occurrences of two independent words, per pair of their occurrences.
    expected_rate = pairs.select(F.sum("n")).scalar() / F.pow(
        counts.select(F.sum("n")).scalar(), 2
    )
    lookup = F.broadcast(counts) if counts.count() <= MAX_BROADCAST_WORDS else counts
    for join_key in ("word", "neighbour"):
        pairs = skew_join(pairs, lookup.toDF(join_key, f"{join_key}_n"), join_key)
    smoothed_pmi = F.log1p(
        F.col("n") / (expected_rate * F.col("word_n") * F.col("neighbour_n"))
    )
    entries = pairs.select("word", "neighbour", smoothed_pmi).toDF(
        "row", "column", "weight"
    )
    _, vectors = factorize(entries, size, iterations, confidence=4.0, symmetric=True)
    l2_norm = "greatest(sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x)), 1e-300)"
    unit_vector = f"zip_with(vector, array_repeat({l2_norm}, {size}), (x, length) -> float(x / length))"
    return vectors.selectExpr("column AS word", f"{unit_vector} AS vector")


def find_similar_words(vectors: DataFrame, top: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each ``word``'s nearest neighbours by cosine: ``pos``, ``suggestion``, ``similarity``."""
    nearest = best_matches(vectors, vectors, vectors.select("word", "word"), top)
    return nearest.selectExpr(
        "query AS word", "pos", "item AS suggestion", "score AS similarity"
    )
