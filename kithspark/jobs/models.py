"""Jobs that train and save models."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame

from kithspark.operators.recommend.backtest import split_edges_by_time, label_outcomes
from kithspark.operators.recommend.learned import score_candidates, train_follow_model
from kithspark.operators.text.language_models import (
    fit_mixture,
    compute_word_probabilities,
)
from kithspark.plans.small import create_small_df
from kithspark.sinks.table import save_table

MIXTURE_WEIGHTS_SCHEMA = "n_words bigint, weight double, perplexity double"


def train_follow_ranking(
    follows: DataFrame, cutoff: datetime, model_folder: str
) -> DataFrame:
    """Train and save a model on the follow edges before a cutoff, then score their candidates.

    Later edges are used only to populate the ``followed`` label for evaluating the scores. The model
    directory must not already exist.
    """
    train_edges, test_edges = split_edges_by_time(follows, cutoff)
    train_follow_model(train_edges).save(model_folder)
    return label_outcomes(
        score_candidates(train_edges, LogisticRegressionModel.load(model_folder)),
        test_edges,
    )


def fit_mixture_weights(
    counts: DataFrame, held_out_lines: DataFrame, table_folder: str
) -> DataFrame:
    """Fit mixture weights for the 0- to 5-gram models on held-out lines and save them as a table."""
    mixture = fit_mixture(compute_word_probabilities(counts, held_out_lines))
    rows = (
        [
            (*indexed_weight, mixture.perplexity)
            for indexed_weight in enumerate(mixture.weights)
        ]
        if mixture
        else []
    )
    return save_table(
        create_small_df(counts.sparkSession, rows, MIXTURE_WEIGHTS_SCHEMA), table_folder
    )
