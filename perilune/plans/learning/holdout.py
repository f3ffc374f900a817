"""Time-based train/test split and scoring helpers for forecast models."""

from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, lit, when

from perilune.reporting import Report

FIRST_TEST_DATE = date(2025, 5, 1)


class Forecast(NamedTuple):
    """Predictions for all rows and evaluation metrics for the test set."""

    scored: DataFrame
    quality: Report


def split_name(day: Column, first_test_date: date) -> Column:
    return when(day < lit(first_test_date), "train").otherwise("test")


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features_column: str
) -> Column:
    """Build the linear predictor over an array column as a native expression, so executors do not need the model."""
    terms = [
        float(weight) * get(features_column, index)
        for index, weight in enumerate(model.coefficients.toArray())
    ]
    return sum(terms, lit(model.intercept))
