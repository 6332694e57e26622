"""Helpers for training and evaluating models with a time-based train/test split."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST_TEST_YEAR = 2025

# Feature hashing keeps model size independent of category cardinality.
HASHED_FEATURES = 2**15


@dataclass(frozen=True)
class Predictions:
    """A model's predictions and named test metrics; a metric is ``None`` without test rows."""

    rows: DataFrame
    figures: dict[str, float | None]


def with_train_test_split(
    df: DataFrame, has_target: Column, unlabelled_split: str, test_from: int
) -> DataFrame:
    """Add ``row_use``: test from year ``test_from`` onward, train for earlier or null years.

    Rows without a target are assigned to ``unlabelled_split``.
    """
    labelled_split = F.when(F.col("pub_year") >= test_from, "test").otherwise("train")
    return df.withColumn(
        "row_use", F.when(has_target, labelled_split).otherwise(unlabelled_split)
    )


def in_split(split: str) -> Column:
    """Return whether a row belongs to the given split."""
    return F.col("row_use") == split


def age(test_from: int) -> Column:
    """Return the approximate decades before the test period, saturating for extreme years."""
    return F.tanh((test_from - F.col("pub_year").cast("double")) / 10)


def fit_on_hashed_features(
    estimator: Estimator,
    materialized_df: DataFrame,
    categorical_columns: Sequence[str],
    numeric_columns: Sequence[str] = (),
) -> PipelineModel:
    """Fit on the hashed features of a materialized DataFrame. Null and unseen values have no effect.

    A fitted model references its training session, and Spark 4.1 cannot serialize a session with
    observed metrics for the executors, so the data is reloaded in a new session.
    """
    reader = materialized_df.sparkSession.newSession().read.schema(
        materialized_df.schema
    )
    train_df = reader.parquet(*materialized_df.inputFiles())
    hasher = FeatureHasher(
        numFeatures=HASHED_FEATURES,
        inputCols=[*categorical_columns, *numeric_columns],
        categoricalCols=list(categorical_columns),
        outputCol="features",
    )
    return Pipeline(stages=[hasher, estimator]).fit(train_df)
