"""Data quality job: build all star schema quality reports and save them in the warehouse."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from tendermill.reports import star_checks
from tendermill.schema import FACT_TABLE
from tendermill.session import run_concurrently
from tendermill.sources.scratch import materialize
from tendermill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

QUALITY_REPORT_TABLE = "report_star_quality"
CURRENCY_REPORT_TABLE = "report_currency_distribution"
FLAG_SHARES_REPORT_TABLE = "report_flag_shares"


def build_quality_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the quality summary, currency distribution and flag shares, keyed by table name."""
    warehouse.require_ready()
    stats_df = materialize(
        star_checks.aggregate_fact_stats(warehouse[FACT_TABLE])
    ).frame
    return run_concurrently(
        warehouse.spark,
        {
            QUALITY_REPORT_TABLE: partial(
                star_checks.quality_summary, warehouse, stats_df
            ),
            CURRENCY_REPORT_TABLE: partial(
                star_checks.distribution_by_currency, stats_df
            ),
            FLAG_SHARES_REPORT_TABLE: partial(star_checks.flag_shares, stats_df),
        },
    )


def check_warehouse(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Save and return the reports. Data quality issues are reported but never fail the job."""
    saved_reports = warehouse.replace(build_quality_reports(warehouse))
    log.info("Saved %s in %s", ", ".join(saved_reports), warehouse.location)
    return {name: warehouse[name] for name in saved_reports}
