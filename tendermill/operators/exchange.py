"""Exchange rate lookup by effective date: an as-of join implemented as an equi-join by month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendermill.functions.amounts import DOP
from tendermill.operators.joins import join_lookup_table
from tendermill.operators.reshape import named
from tendermill.sources.scratch import materialize


class ExchangeRates:
    """Lookup of ``dop_per_unit`` quotes by ``currency`` and ``rate_date``.

    A valid quote has a currency, a date and a positive rate, and is effective until the next one.
    Same-day quotes are deduplicated by highest ``rate_id``. Each quote is indexed under every
    month it spans, so a lookup scans at most 32 quotes instead of the full history.
    """

    def __init__(self, quotes_df: DataFrame):
        dated_df = quotes_df.dropna(subset="rate_date")
        valid_df = dated_df.where(
            (F.col("currency") != DOP) & (F.col("dop_per_unit") > 0)
        )
        max_epoch_day = valid_df.agg(F.max(F.unix_date("rate_date"))).first()[0]
        self._last_day = F.date_from_unix_date(F.lit(max_epoch_day or 0))
        next_date = F.lead("rate_date").over(
            Window.partitionBy("currency").orderBy("rate_date")
        )
        months = F.sequence(
            F.trunc("rate_date", "month"),
            F.trunc(F.coalesce("until", self._last_day), "month"),
            F.expr("INTERVAL 1 MONTH"),
        )
        quotes_desc = F.sort_array(
            F.collect_list(F.struct("rate_date", "dop_per_unit")), False
        )
        monthly_quotes_df = (
            valid_df.groupBy("currency", "rate_date")
            .agg(F.max_by("dop_per_unit", "rate_id").alias("dop_per_unit"))
            .withColumn("until", next_date)
            .withColumn("_month", F.explode(months))
            .groupBy(F.col("currency").alias("_currency"), "_month")
            .agg(quotes_desc.alias("_quotes"))
        )
        self._by_month = materialize(monthly_quotes_df).frame

    def attach(
        self, df: DataFrame, currency: Column, as_of_date: Column, output_column: str
    ) -> DataFrame:
        """Add a struct of ``rate_date`` and ``dop_per_unit``, null if no quote applies.

        DOP always has rate 1, even with a null date. No rows are dropped or duplicated.
        """
        join_keys = {
            "_currency": currency,
            "_month": F.trunc(F.least(as_of_date, self._last_day), "month"),
        }
        effective_quote = F.get(
            F.filter("_quotes", lambda quote: quote["rate_date"] <= as_of_date), 0
        )
        dop_quote = F.struct(*named(rate_date=F.lit(None), dop_per_unit=F.lit(1)))
        joined_df = join_lookup_table(
            df.withColumns(join_keys), self._by_month, list(join_keys)
        )
        quote = F.when(currency == DOP, dop_quote).otherwise(effective_quote)
        return joined_df.withColumn(output_column, quote).drop(*self._by_month.columns)
