"""Training of small linear classifiers on a bounded sample of labelled rows."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, exp, log, xxhash64

from perilune.llm.staging import settle
from perilune.operators.ranking import earliest_per_key

# Limit the training sample size, since its ids are broadcast and its features are collected to the driver.
MAX_TRAINING_ROWS = 50_000


class LinearModel(NamedTuple):
    bias: float
    weights: Sequence[float]

    def log_odds(self, features: Column) -> Column:
        return sum(
            features[index] * float(weight) for index, weight in enumerate(self.weights)
        ) + float(self.bias)


def sample_labelled_rows(
    df: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` labelled rows by id hash, adding `label_col` from `labels` as `label`.

    `df` must have `doc_order` and `text_hash`. Null labels are ignored and multiple labels per id are averaged.
    The sample is deduplicated by text and by id so that duplicates cannot dominate training.
    """
    sampled_labels = (
        labels.select(
            col("doc_id").cast("bigint").alias("doc_order"),
            col(label_col).cast("double").alias("label"),
        )
        .dropna()
        .groupBy("doc_order")
        .agg(avg("label").alias("label"))
        .orderBy(xxhash64("doc_order"))
        .limit(max_rows)
    )
    unique_texts = earliest_per_key(
        df.join(broadcast(sampled_labels), "doc_order"), ["text_hash"], ["doc_order"]
    )
    return settle(
        earliest_per_key(unique_texts, ["doc_order"], ["text_hash"]), "training-sample"
    )


def collect_examples(
    sample: DataFrame, features: Column, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the feature matrix and labels from a `sample_labelled_rows` result, in deterministic order."""
    table = (
        sample.select("doc_order", features.alias("features"), "label")
        .toArrow()
        .sort_by("doc_order")
    )
    values = table["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.astype(float).reshape(-1, num_features), table["label"].to_numpy()


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: LinearModel, prior_spread: float
) -> LinearModel:
    """Fit a logistic regression by Newton's method, with L2 regularization towards `prior`."""
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    prior_mean = np.array([prior.bias, *prior.weights], float)
    precision = prior_spread**-2

    def loss(weights: np.ndarray) -> float:
        log_odds = design_matrix @ weights
        return (
            np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
            + precision * np.sum((weights - prior_mean) ** 2) / 2
        )

    weights = prior_mean
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        gradient = design_matrix.T @ (probs - labels) + precision * (
            weights - prior_mean
        )
        hessian = (
            design_matrix.T * (probs * (1 - probs))
        ) @ design_matrix + precision * np.eye(len(prior_mean))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return LinearModel(weights[0], weights[1:])


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def logit(probability: Column) -> Column:
    return log(probability / (1 - probability))
