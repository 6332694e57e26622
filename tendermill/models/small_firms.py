"""Predict the probability that a process targets small firms using logistic regression."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendermill.models.holdout import (
    FIRST_TEST_YEAR,
    Predictions,
    age,
    fit_on_hashed_features,
    in_split,
    with_train_test_split,
)
from tendermill.operators.reshape import named
from tendermill.sources.scratch import materialize

CATEGORIES = ["unit_key", "modality_key", "process_object", "currency", "magnitude"]

# L2 regularisation strength, which mainly affects categories with few rows.
PRIOR_PRECISION = 8

# Rows with identical features and label get full weight up to this fraction of the training set
# or ten rows, whichever is larger. Beyond that, their weight grows only logarithmically.
FULL_WEIGHT_SHARE = 0.0005

_OUTPUT_COLUMNS = ("fact_id", "is_mipymes", "row_use")


def score_flags(fact_df: DataFrame, test_from: int = FIRST_TEST_YEAR) -> Predictions:
    """Score each fact row with the ``probability`` of ``is_mipymes``, using no flags as features.

    Rows with identical features and label are first aggregated into one weighted row. Groups large
    enough to indicate bulk duplication are downweighted.
    """
    df = with_train_test_split(
        fact_df, F.col("is_mipymes").isNotNull(), "unknown", test_from
    ).withColumns(
        {
            "magnitude": F.floor(2 * F.log10("estimated_amount")),
            "age": age(test_from),
        }
    )
    feature_columns = [*CATEGORIES, "age"]
    train_df = df.where(in_split("train")).withColumn(
        "label", F.col("is_mipymes").cast("double")
    )
    aggregated = materialize(
        train_df.groupBy(*feature_columns, "label").count(),
        facts=F.sum("count"),
        share=F.sum(F.col("label") * F.col("count")) / F.sum("count"),
    )
    positive_rate = aggregated.metrics["share"]
    if positive_rate in (None, 0, 1):
        scored_df = df
        probability = F.lit(positive_rate).cast("double")
    else:
        count = F.col("count")
        threshold = max(10, FULL_WEIGHT_SHARE * aggregated.metrics["facts"])
        weight = F.when(
            count > threshold, threshold * (1 + F.log(count / threshold))
        ).otherwise(count)
        aggregated = materialize(
            aggregated.frame.withColumn("weight", weight), weight=F.sum("weight")
        )
        l2_penalty = PRIOR_PRECISION / aggregated.metrics["weight"]
        regression = LogisticRegression(
            weightCol="weight",
            regParam=l2_penalty,
            standardization=False,
            maxIter=40,
            tol=1e-4,
        )
        scored_df = fit_on_hashed_features(
            regression, aggregated.frame, CATEGORIES, ["age"]
        ).transform(df)
        probability = vector_to_array(F.col("probability"))[1]
    predictions_df = scored_df.select(
        *_OUTPUT_COLUMNS, probability.alias("probability")
    )
    return Predictions(predictions_df, _compute_metrics(predictions_df))


def _compute_metrics(predictions_df: DataFrame) -> dict[str, float | None]:
    """Compute test ROC AUC (at most 10,001 score bins) and expected positives in unlabelled rows."""
    label = F.col("is_mipymes")
    is_test = in_split("test")
    bins = predictions_df.groupBy(F.round("probability", 4).alias("score")).agg(
        *named(
            yes=F.count_if(is_test & label).cast("double"),
            no=F.count_if(is_test & ~label).cast("double"),
            expected=F.sum(F.when(in_split("unknown"), F.col("probability"))),
        )
    )
    negatives_below = F.sum("no").over(Window.orderBy("score")) - F.col("no") / 2
    metrics_df = bins.withColumn("won", F.col("yes") * negatives_below).agg(
        *named(
            test_auc=F.try_divide(F.sum("won"), F.sum("yes") * F.sum("no")),
            expected_true_among_unknown=F.sum("expected"),
        )
    )
    return metrics_df.first().asDict()
