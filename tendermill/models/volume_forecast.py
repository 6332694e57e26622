"""Forecast monthly record counts per modality with a linear trend and multiplicative seasonality.

Seasonality is shared by all modalities, since the budget year drives it and small modalities are
too noisy to estimate their own. Each modality has its own trend, weighted towards recent months.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendermill.models.holdout import Predictions
from tendermill.operators.reshape import named
from tendermill.operators.star import StarSchema
from tendermill.reports.calendar import explode_months
from tendermill.sources.scratch import materialize

FORECAST_START = datetime.date(2025, 7, 1)
HALF_LIFE_MONTHS = 36

# A month above this multiple of the rolling 75th percentile is treated as a bulk load.
SPIKE_FACTOR = 4

_KEYS = ["modality_name", "month_start"]


def forecast_volume(
    star: StarSchema, start: datetime.date = FORECAST_START, horizon_months: int = 18
) -> Predictions:
    """Return forecast and actual counts from the month of ``start``, training only on earlier data.

    The metrics are total absolute errors over the first twelve months, for the forecast and for a
    baseline that repeats each modality's mean over the preceding twelve months.
    """
    start_month = F.lit(start.replace(day=1))
    counts_df = (
        star.facts_with("modality_name", how="inner")
        .dropna(subset="publication_date")
        .groupBy(
            "modality_name", F.trunc("publication_date", "month").alias("month_start")
        )
        .agg(F.count("*").alias("actual_rows"))
    )
    monthly_counts = materialize(
        counts_df, earliest=F.min("month_start").cast("string")
    )

    def build_monthly_series(
        modalities: DataFrame, first_month: Column, last_month: Column
    ) -> DataFrame:
        date_spine = modalities.withColumn(
            "month_start", explode_months(first_month, last_month)
        )
        return date_spine.join(monthly_counts.frame, _KEYS, "left").withColumns(
            {
                "actual_rows": F.coalesce("actual_rows", F.lit(0)),
                "step": F.months_between("month_start", start_month).cast("int"),
                "month": F.month("month_start"),
            }
        )

    known_modalities = (
        monthly_counts.frame.where(F.col("month_start") < start_month)
        .select("modality_name")
        .distinct()
    )
    history_df = build_monthly_series(
        known_modalities,
        F.lit(monthly_counts.metrics["earliest"]),
        F.add_months(start_month, -1),
    )
    history_df = materialize(_smooth_spikes(history_df)).frame
    seasonal_factor = F.element_at(F.lit(_seasonal_factors(history_df)), F.col("month"))

    step, actual = F.col("step"), F.col("actual_rows")
    predicted = F.greatest(
        (F.col("level") + F.col("slope") * step) * seasonal_factor, F.lit(0.0)
    )
    future_df = build_monthly_series(
        _fit_trends(history_df, seasonal_factor),
        start_month,
        F.add_months(start_month, horizon_months - 1),
    )
    forecast = materialize(
        future_df.withColumn("forecast_rows", predicted),
        test_error=F.sum(F.when(step < 12, F.abs(F.col("forecast_rows") - actual))),
        baseline_error=F.sum(F.when(step < 12, F.abs(F.col("recent_mean") - actual))),
    )
    metrics = {
        name: forecast.metrics[name] for name in ("test_error", "baseline_error")
    }
    return Predictions(
        forecast.frame.select(*_KEYS, "actual_rows", "forecast_rows"), metrics
    )


def _smooth_spikes(history_df: DataFrame) -> DataFrame:
    """Replace spikes with the centred 13-month rolling median so they do not distort the trend."""
    window = Window.partitionBy("modality_name").orderBy("step").rowsBetween(-6, 6)
    actual = F.col("actual_rows")
    median, upper_quartile = (
        F.percentile(actual, quantile).over(window) for quantile in (0.5, 0.75)
    )
    # The margin prevents random noise from being flagged as a spike in low-volume modalities.
    is_spike = actual > SPIKE_FACTOR * (upper_quartile + 5)
    return history_df.withColumn(
        "actual_rows", F.when(is_spike, median).otherwise(actual)
    )


def _seasonal_factors(history_df: DataFrame) -> list[float]:
    """Return the ratio of row count to centred 12-month moving average for January to December."""
    totals = history_df.groupBy("step", "month").agg(F.sum("actual_rows").alias("rows"))
    wide_window, narrow_window = (
        Window.orderBy("step").rowsBetween(-radius, radius) for radius in (6, 5)
    )
    moving_average = (
        F.sum("rows").over(wide_window) + F.sum("rows").over(narrow_window)
    ) / 24
    # Add-one smoothing keeps the factors above zero on sparse data.
    factors = (
        totals.withColumn(
            "usual", F.when(F.count("*").over(wide_window) == 13, moving_average)
        )
        .dropna()
        .groupBy("month")
        .agg((F.sum("rows") + 1) / (F.sum("usual") + 1))
    )
    factor_by_month = dict(factors.collect())
    return [factor_by_month.get(month, 1.0) for month in range(1, 13)]


def _fit_trends(history_df: DataFrame, seasonal_factor: Column) -> DataFrame:
    """Fit a weighted least-squares trend to each modality's seasonally adjusted counts."""
    x = F.col("step").cast("double")
    y = F.col("actual_rows") / seasonal_factor
    weight = F.pow(F.lit(2.0), x / HALF_LIFE_MONTHS)

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    fitted_slope = F.try_divide(
        weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y),
        weighted_mean(x * x) - weighted_mean(x) * weighted_mean(x),
    )
    # At least two years of history are needed to separate trend from seasonality.
    slope = F.when(F.count("*") >= 24, fitted_slope).otherwise(0.0)
    return history_df.groupBy("modality_name").agg(
        *named(
            slope=slope,
            level=weighted_mean(y) - slope * weighted_mean(x),
            recent_mean=F.sum(F.when(x >= -12, F.col("actual_rows"))) / 12,
        )
    )
