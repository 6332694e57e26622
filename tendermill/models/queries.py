"""Entry points that run each model on a dataset directory, given ``(spark, data_dir)``.

Test metrics are logged alongside those of a naive baseline.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from tendermill.models.amount_limits import compute_sigma_clip_limits
from tendermill.models.holdout import Predictions
from tendermill.models.purchase_kind import classify_titles
from tendermill.models.small_firms import score_flags
from tendermill.models.typical_amount import estimate_amounts
from tendermill.models.unit_segments import segment_units
from tendermill.models.volume_forecast import forecast_volume
from tendermill.operators.star import StarSchema
from tendermill.schema import FACT_TABLE, STAGING_TABLE
from tendermill.sources.dataset import EXPORT_TABLE, Dataset

log = logging.getLogger(__name__)


def _report_metrics(model_name: str, predictions: Predictions) -> DataFrame:
    log.info("%s: %s", model_name, predictions.figures)
    return predictions.rows


def classify_process_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the kind of purchase from each staging row's title."""
    return _report_metrics(
        "Kind of purchase", classify_titles(Dataset(spark, data_dir)[STAGING_TABLE])
    )


def estimate_missing_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a typical amount for every DOP fact row, including those without a valid amount."""
    return _report_metrics(
        "Typical amount", estimate_amounts(Dataset(spark, data_dir)[FACT_TABLE])
    )


def score_mipymes_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each fact row's process targets small firms."""
    return _report_metrics(
        "Small-firm flag", score_flags(Dataset(spark, data_dir)[FACT_TABLE])
    )


def forecast_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 18 months of forecast and actual record counts per procurement method."""
    return _report_metrics(
        "Monthly volume", forecast_volume(StarSchema(Dataset(spark, data_dir)))
    )


def segment_purchasing_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster purchasing units into five segments by size and buying behaviour."""
    return segment_units(StarSchema(Dataset(spark, data_dir)))


def clipped_amount_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-currency outlier limits for the amounts in the export."""
    return compute_sigma_clip_limits(Dataset(spark, data_dir)[EXPORT_TABLE])
