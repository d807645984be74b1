"""Smoothed language models, which reserve probability mass for unseen n-grams."""

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithspark.functions import text
from kithspark.operators.text.phrases import MAX_WORDS, count_word_histories
from kithspark.operators.text.suggestions import get_continuations
from kithspark.plans.scratch import materialize, save_with_metrics
from kithspark.plans.skew import skew_join
from kithspark.plans.small import matrix_literal

DISCOUNT = 0.75
# Newton step sizes tried in each iteration. All are below 1, so no weight reaches zero.
STEP_FRACTIONS = (0.3, 0.7, 0.95)


class MixtureFit(NamedTuple):
    """Interpolation weights for the n-gram models of order 0, 1, 2, ... and the resulting perplexity."""

    weights: list[float]
    perplexity: float


def fit_kneser_ney_bigrams(lines: DataFrame, discount: float = DISCOUNT) -> DataFrame:
    """Fit an interpolated Kneser-Ney bigram model, returning one row per observed bigram.

    ``backoff`` is the probability mass reserved by a context, and ``continuation`` is a word's share
    of that mass. Their product is the probability of an unseen bigram.
    """
    bigrams = (
        count_word_histories(lines, 2)
        .filter("history != ''")
        .withColumnRenamed("history", "context")
    )
    bigrams, metrics = save_with_metrics(materialize, bigrams, n_pairs=F.count("*"))
    contexts = bigrams.groupBy("context").agg(
        F.sum("n").alias("total"),
        (discount * F.count("*") / F.sum("n")).alias("backoff"),
    )
    words = bigrams.groupBy("word").agg(
        (F.count("*") / metrics["n_pairs"]).alias("continuation")
    )
    probability = (F.col("n") - discount) / F.col("total") + F.col("backoff") * F.col(
        "continuation"
    )
    return skew_join(skew_join(bigrams, contexts, "context"), words, "word").select(
        "context",
        "word",
        "n",
        "backoff",
        "continuation",
        probability.alias("probability"),
    )


def compute_word_probabilities(counts: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the probabilities ``p0`` to ``p5`` that each n-gram order assigns to the words in ``lines``.

    ``p0`` is uniform over the vocabulary plus one unknown word. A model backs off to the next lower
    order if its context is unseen or would extend past the start of the line. ``n`` is the number of
    tokens with that combination of probabilities.

    Models are joined from the highest order down, so each row carries only the context it still needs.
    """
    is_unigram = ~F.col("phrase").contains(" ")
    counts, metrics = save_with_metrics(
        materialize,
        counts,
        n_known=F.count_if(is_unigram),
        total=F.sum(F.when(is_unigram, F.col("n"))),
    )
    tokens = count_word_histories(lines).withColumnRenamed("history", "context")
    prob_cols = []
    for context_length in range(MAX_WORDS - 1, 0, -1):
        ngrams = counts.filter(text.word_count(F.col("phrase")) == context_length + 1)
        continuations = get_continuations(ngrams, threshold=0).toDF(
            "context", "word", "seen"
        )
        totals = continuations.groupBy("context").agg(F.sum("seen").alias("total"))
        lookups = tokens.withColumn(
            "context", text.last_words(F.col("context"), context_length)
        )
        lookups = skew_join(
            skew_join(lookups, continuations, ["context", "word"], "left"),
            totals,
            "context",
            "left",
        )
        prob_cols.append(f"own{context_length + 1}")
        tokens = lookups.selectExpr(
            *tokens.columns, f"nvl(seen, 0) / total AS {prob_cols[-1]}"
        )
    unigrams = counts.filter(is_unigram).selectExpr("phrase AS word", "n AS seen")
    unigram_prob = F.try_divide(F.expr("nvl(seen, 0)"), F.lit(metrics["total"] or 0))
    probabilities = [*prob_cols, unigram_prob, F.lit(1 / (1 + metrics["n_known"]))]
    tokens = skew_join(tokens, unigrams, "word", "left").select(
        "n",
        *(
            F.coalesce(*probabilities[MAX_WORDS - k :]).alias(f"p{k}")
            for k in range(MAX_WORDS + 1)
        ),
    )
    return tokens.groupBy(*(f"p{k}" for k in range(MAX_WORDS + 1))).agg(
        F.sum("n").alias("n")
    )


def _evaluate_log_likelihood(
    probabilities: DataFrame, candidates: np.ndarray
) -> list[np.ndarray]:
    """Compute the mean log-likelihood, gradient and negative Hessian for each weight vector in one pass."""
    orders = range(candidates.shape[1])

    def weighted_means_sql(terms: Iterable[str]) -> str:
        return f"array({', '.join(f'sum(n * {term}) / sum(n)' for term in terms)})"

    rows = (
        probabilities.select(
            "*",
            F.posexplode(matrix_literal(candidates.tolist())).alias("trial", "weights"),
        )
        .withColumn("mixed", F.expr(" + ".join(f"weights[{k}] * p{k}" for k in orders)))
        .selectExpr("trial", "n", "mixed", *(f"p{k} / mixed AS r{k}" for k in orders))
        .groupBy("trial")
        .agg(
            F.expr("sum(n * ln(mixed)) / sum(n) AS fit"),
            F.expr(weighted_means_sql(f"r{k}" for k in orders)).alias("gradient"),
            F.expr(
                weighted_means_sql(
                    f"r{min(j, k)} * r{max(j, k)}" for j in orders for k in orders
                )
            ).alias("curvature"),
        )
        .collect()
    )
    return [
        np.array([row[name] for row in sorted(rows)])
        for name in ("fit", "gradient", "curvature")
    ]


def _solve_newton_step(gradient: np.ndarray, neg_hessian: np.ndarray) -> np.ndarray:
    """Return the weights that maximize the quadratic approximation, fixing at zero any that would be negative."""
    is_free = np.ones(len(gradient), dtype=bool)
    while True:
        ones = np.ones((1, is_free.sum()))
        kkt_matrix = np.block(
            [[neg_hessian[np.ix_(is_free, is_free)], ones.T], [ones, 0]]
        )
        weights = np.zeros(len(gradient))
        weights[is_free] = np.linalg.lstsq(
            kkt_matrix, [*(2 * gradient[is_free]), 1], rcond=None
        )[0][:-1]
        if weights.min() >= 0:
            return weights
        is_free[weights.argmin()] = False


def fit_mixture(
    probabilities: DataFrame, tolerance: float = 0.001
) -> MixtureFit | None:
    """Fit maximum-likelihood mixture weights to the output of :func:`compute_word_probabilities`.

    Returns None if the input is empty.

    Each iteration tries Newton steps, which converge quickly, and an expectation-maximization step,
    which always improves the fit. The mean log-likelihood is concave in the weights, so the largest
    gradient component bounds the factor by which perplexity can still decrease. Fitting stops when
    that bound is within ``tolerance``.
    """
    probabilities, metrics = save_with_metrics(
        materialize, probabilities, n_rows=F.count("*")
    )
    if not metrics["n_rows"]:
        return None
    n_models = MAX_WORDS + 1
    candidates = np.full((1, n_models), 1 / n_models)
    while True:
        log_likelihoods, gradients, neg_hessians = _evaluate_log_likelihood(
            probabilities, candidates
        )
        best_idx = log_likelihoods.argmax()
        weights, gradient = candidates[best_idx], gradients[best_idx]
        if gradient.max() <= 1 + tolerance:
            return MixtureFit(weights.tolist(), math.exp(-log_likelihoods[best_idx]))
        step = (
            _solve_newton_step(
                gradient, neg_hessians[best_idx].reshape(n_models, n_models)
            )
            - weights
        )
        candidates = np.array(
            [
                weights * gradient,
                *(weights + fraction * step for fraction in STEP_FRACTIONS),
            ]
        )
        candidates /= candidates.sum(axis=1, keepdims=True)
