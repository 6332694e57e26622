"""Date dimension and time intelligence reports built on a continuous date spine."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendermill.functions.amounts import dop_amount, zero_if_null
from tendermill.operators.reshape import named
from tendermill.operators.star import StarSchema
from tendermill.sources.scratch import materialize

_SATURDAY = 6


def explode_months(start_month: Column, end_month: Column) -> Column:
    """Generate one row per month start date from ``start_month`` to ``end_month``, inclusive."""
    return F.explode(
        F.sequence(
            start_month.cast("date"), end_month.cast("date"), F.expr("INTERVAL 1 MONTH")
        )
    )


def build_date_dimension(fact_df: DataFrame) -> DataFrame:
    """Return each day of the years the facts span, with calendar attributes and ``fact_rows``."""
    daily_counts_df = fact_df.groupBy(
        F.col("publication_date").alias("cal_date")
    ).count()
    year, cal_date = F.col("year"), F.col("cal_date")
    dates_in_year = F.sequence(
        F.make_date(year, F.lit(1), F.lit(1)), F.make_date(year, F.lit(12), F.lit(31))
    )
    year_range = F.sequence(
        F.year(F.min("publication_date")), F.year(F.max("publication_date"))
    )
    years_df = fact_df.select(F.explode(year_range).alias("year"))
    date_spine_df = years_df.select(F.explode(dates_in_year).alias("cal_date"))
    iso_weekday = F.weekday(cal_date) + 1
    return date_spine_df.join(daily_counts_df, "cal_date", "left").select(
        "cal_date",
        *named(
            date_key=F.year(cal_date) * 10_000
            + F.month(cal_date) * 100
            + F.dayofmonth(cal_date),
            cal_year=F.year(cal_date),
            cal_quarter=F.quarter(cal_date),
            cal_month=F.month(cal_date),
            cal_day=F.dayofmonth(cal_date),
            iso_weekday=iso_weekday,
            iso_week=F.weekofyear(cal_date),
            is_weekend=iso_weekday >= _SATURDAY,
            fact_rows=F.coalesce("count", F.lit(0)),
        ),
    )


def _aggregate_monthly_metrics(fact_df: DataFrame) -> DataFrame:
    """Aggregate the DOP ``amount``, ``codes`` and ``first_codes`` per modality and month with facts.

    The months in which a process code occurs are encoded as one bitmask per year, so codes are
    shuffled only once. A code counts toward ``first_codes`` in the month of its lowest set bit.
    """
    publication_date = F.col("publication_date")
    month_mask = F.col("months")
    month = F.col("month")
    mask_counts_df = (
        fact_df.groupBy(
            "modality_name", F.year(publication_date).alias("year"), "process_code"
        )
        .agg(F.expr("bit_or(1 << month(publication_date))").alias("months"))
        .groupBy("modality_name", "year", month_mask)
        .count()
    )
    is_first_month = F.expr("months & -months = 1 << month")
    counts_df = (
        mask_counts_df.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .where(F.bit_get(month_mask, month) == 1)
        .groupBy(
            "modality_name", F.make_date("year", month, F.lit(1)).alias("month_start")
        )
        .agg(
            *named(
                codes=F.sum("count"),
                first_codes=F.sum(F.when(is_first_month, F.col("count"))),
            )
        )
    )
    by_month = fact_df.groupBy(
        "modality_name", F.trunc(publication_date, "month").alias("month_start")
    )
    amounts_df = by_month.agg(F.sum(dop_amount()).alias("amount"))
    return counts_df.join(amounts_df, ["modality_name", "month_start"])


def compute_time_intelligence(star: StarSchema) -> DataFrame:
    """Compute monthly, year-to-date, rolling and year-over-year metrics per modality and month.

    A process code adds to the year-to-date count only in the first month it occurs each year.
    """
    join_keys = ["modality_name", "month_start"]
    fact_df = star.facts_with("modality_name", how="inner").dropna(
        subset="publication_date"
    )
    monthly_df = _aggregate_monthly_metrics(fact_df)
    month_str = F.col("month_start").cast("string")
    materialized = materialize(
        monthly_df, first=F.min(month_str), last=F.max(month_str)
    )
    months = explode_months(
        F.lit(materialized.metrics["first"]), F.lit(materialized.metrics["last"])
    )
    month_spine_df = (
        materialized.frame.select("modality_name")
        .distinct()
        .withColumn("month_start", months)
    )

    modality_window = Window.partitionBy("modality_name").orderBy("month_start")
    ytd_window = Window.partitionBy("modality_name", F.year("month_start")).orderBy(
        "month_start"
    )
    amount, zero = zero_if_null("amount"), F.lit(0)
    metrics_df = month_spine_df.join(materialized.frame, join_keys, "left").select(
        *join_keys,
        *named(
            processes=F.coalesce("codes", zero),
            ytd_processes=F.coalesce(F.sum("first_codes").over(ytd_window), zero),
            dop_total=amount,
            ytd_dop_total=F.sum(amount).over(ytd_window),
            rolling_dop_total=F.sum(amount).over(modality_window.rowsBetween(-11, 0)),
            prior_year_dop_total=F.lag(amount, 12).over(modality_window),
        ),
    )
    prior_total = F.col("prior_year_dop_total")
    yoy_growth = F.try_divide(
        (F.col("dop_total") - prior_total).cast("double"), prior_total.cast("double")
    )
    return metrics_df.withColumn("yoy_growth", yoy_growth)
