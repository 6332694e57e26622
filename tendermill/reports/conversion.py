"""Currency conversion reports using the exchange rate for each fact's publication date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.functions.amounts import dop_amount, total
from tendermill.operators.exchange import ExchangeRates
from tendermill.operators.reshape import named
from tendermill.schema import MONEY_TOTAL_TYPE


def _with_amount_dop(fact_df: DataFrame, rates: ExchangeRates) -> DataFrame:
    with_rates_df = rates.attach(
        fact_df, F.col("currency"), F.col("publication_date"), "own"
    )
    amount_dop = F.col("estimated_amount") * F.col("own.dop_per_unit")
    return with_rates_df.withColumn("amount_dop", amount_dop.cast(MONEY_TOTAL_TYPE))


def convert_facts(fact_df: DataFrame, rates: ExchangeRates) -> DataFrame:
    """Return each fact with its exchange rate and DOP amount rounded to cents (null if no rate)."""
    return _with_amount_dop(fact_df, rates).select(
        "fact_id",
        "currency",
        "publication_date",
        "estimated_amount",
        "own.*",
        "amount_dop",
    )


def compute_yearly_totals(fact_df: DataFrame, rates: ExchangeRates) -> DataFrame:
    """Compute yearly totals converted to DOP and USD, DOP-only totals and unconverted row counts."""
    converted_df = _with_amount_dop(fact_df, rates)
    # The USD rate is constant within a day, so aggregate by day before looking it up.
    daily_df = converted_df.groupBy("pub_year", "publication_date").agg(
        *named(
            rows=F.count("*"),
            converted=F.count("amount_dop"),
            dop_only=total(dop_amount()),
            in_dop=total("amount_dop"),
        )
    )
    usd_rate = F.col("usd.dop_per_unit")
    usd_row_count = F.when(usd_rate.isNotNull(), F.col("converted")).otherwise(0)
    with_rates_df = rates.attach(
        daily_df, F.lit("USD"), F.col("publication_date"), "usd"
    )
    return with_rates_df.groupBy("pub_year").agg(
        *named(
            fact_rows=F.sum("rows"),
            rows_without_dop=F.sum("rows") - F.sum("converted"),
            rows_without_usd=F.sum("rows") - F.sum(usd_row_count),
            dop_only_total=total("dop_only"),
            total_in_dop=total("in_dop"),
            total_in_usd=F.sum(
                F.col("in_dop").cast("double") / usd_rate.cast("double")
            ),
        )
    )
