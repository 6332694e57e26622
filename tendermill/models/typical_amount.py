"""Estimate the typical DOP amount of a process using ridge regression on the log amount."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.models.holdout import (
    FIRST_TEST_YEAR,
    Predictions,
    age,
    fit_on_hashed_features,
    in_split,
    with_train_test_split,
)
from tendermill.operators.cleaning import filter_by_currency
from tendermill.operators.reshape import named
from tendermill.sources.scratch import materialize

CATEGORIES = ["unit_key", "modality_key", "process_object"]

# Regularisation shrinks the effect of a category with about this many rows by half.
PRIOR_ROWS = 8

_OUTPUT_COLUMNS = ("fact_id", "estimated_amount", "row_use")


def estimate_amounts(
    fact_df: DataFrame, test_from: int = FIRST_TEST_YEAR
) -> Predictions:
    """Return a ``predicted_amount`` for every DOP fact row, without using its amount as a feature.

    Rows with identical features are first aggregated into one weighted mean. This gives the same
    fit, and optimizer iterations do not have to scan individual fact rows.
    """
    amount = F.col("estimated_amount")
    df = with_train_test_split(
        filter_by_currency(fact_df), amount > 0, "missing", test_from
    )
    df = df.withColumn("age", age(test_from))
    train_df = df.where(in_split("train"))
    grouped = train_df.groupBy(*CATEGORIES, "age")
    aggregated = materialize(
        grouped.agg(*named(label=F.avg(F.log(amount)), weight=F.count("*"))),
        facts=F.sum("weight"),
        low=F.min("label"),
        high=F.max("label"),
    )
    if not aggregated.rows:
        return Predictions(
            df.selectExpr(*_OUTPUT_COLUMNS, "double(null) AS predicted_amount"), {}
        )

    min_label = aggregated.metrics["low"]
    max_label = aggregated.metrics["high"]
    if min_label < max_label:
        l2_penalty = PRIOR_ROWS / aggregated.metrics["facts"]
        regression = LinearRegression(
            weightCol="weight",
            regParam=l2_penalty,
            standardization=False,
            maxIter=40,
            tol=1e-4,
        )
        scored_df = fit_on_hashed_features(
            regression, aggregated.frame, CATEGORIES, ["age"]
        ).transform(df)
    else:
        scored_df = df.withColumn("prediction", F.lit(min_label))
    clipped_prediction = F.least(
        F.greatest("prediction", F.lit(min_label)), F.lit(max_label)
    )
    predictions_df = scored_df.select(
        *_OUTPUT_COLUMNS, F.exp(clipped_prediction).alias("predicted_amount")
    )

    median_log_amount = train_df.agg(F.percentile_approx(F.log(amount), 0.5)).first()[0]
    metrics_df = predictions_df.where(in_split("test")).agg(
        *named(
            test_log_error=F.avg(F.abs(F.log("predicted_amount") - F.log(amount))),
            baseline_log_error=F.avg(F.abs(F.log(amount) - median_log_amount)),
        )
    )
    return Predictions(predictions_df, metrics_df.first().asDict())
