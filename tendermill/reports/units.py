"""Reports on purchasing units.

The data can be heavily skewed by unit, so windows never run over all of a unit's rows. They run
over aggregates whose size is bounded by the date range or the size of the dimension.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendermill.functions.amounts import dop_amount, zero_if_null
from tendermill.functions.text import normalize_name
from tendermill.operators.cleaning import filter_by_currency
from tendermill.operators.components import linked_groups
from tendermill.operators.dimensions import unit_name
from tendermill.operators.joins import join_lookup_table
from tendermill.operators.measures import evaluate_measures
from tendermill.operators.ranking import (
    get_top_n_per_key,
    build_frequency_order,
    get_top_n,
)
from tendermill.operators.reshape import named, explode_variants, union_by_name
from tendermill.operators.star import StarSchema
from tendermill.schema import UNSPECIFIED
from tendermill.sources.scratch import materialize

_UNIT_COLUMNS = ["unit_code", "unit_name"]
_UNIT_YEAR_KEYS = ["unit_key", "pub_year"]


def get_top_units(star: StarSchema, n: int = 10) -> DataFrame:
    """Return the top ``n`` units by fact count.

    Facts without a unit count only toward the denominator of ``record_share``.
    """
    metrics_df = evaluate_measures(
        star, ["records", "total_processes", "dop_total"], by=["unit_key"]
    )
    sort_order = [F.desc("records"), F.asc("unit_name"), F.asc("unit_code")]
    total_count = star.fact.agg(F.count("*")).scalar()
    return get_top_n(
        star.describe(metrics_df, _UNIT_COLUMNS, "inner"), sort_order, n
    ).select(
        *_UNIT_COLUMNS,
        "position",
        "records",
        F.col("total_processes").alias("processes"),
        "dop_total",
        (F.col("records") / total_count).alias("record_share"),
    )


def build_yearly_scorecards(star: StarSchema) -> DataFrame:
    """Compute volume, DOP amounts, rank, MIPYMES share and top modality per unit and year."""
    measures = ["total_processes", "dop_total", "dop_median", "mipymes_share"]
    metrics_df = evaluate_measures(
        star, measures, _UNIT_YEAR_KEYS, {"pub_year": F.col("pub_year").isNotNull()}
    )

    by_modality = star.facts_with("modality_name", how="inner").groupBy(
        *_UNIT_YEAR_KEYS, "modality_name"
    )
    frequency_order = build_frequency_order("count", "modality_name")
    top_modality_df = get_top_n_per_key(
        by_modality.count(), _UNIT_YEAR_KEYS, frequency_order
    )

    unit_window = Window.partitionBy("unit_key").orderBy(
        F.col("pub_year").cast("bigint")
    )
    previous_processes = F.sum("total_processes").over(unit_window.rangeBetween(-1, -1))
    rank = F.rank().over(Window.partitionBy("pub_year").orderBy(F.desc("dop_total")))
    scorecards_df = star.describe(metrics_df, _UNIT_COLUMNS, "inner").join(
        top_modality_df, _UNIT_YEAR_KEYS, "left"
    )
    return scorecards_df.select(
        "unit_code",
        "pub_year",
        "unit_name",
        F.col("total_processes").alias("processes"),
        F.coalesce(previous_processes, F.lit(0)).alias("previous_processes"),
        *measures[1:],
        F.col("modality_name").alias("top_modality"),
        F.when(F.col("dop_total").isNotNull(), rank).alias("amount_rank"),
    )


def get_largest_records(star: StarSchema, n: int = 3) -> DataFrame:
    """Return the top ``n`` positive DOP records per unit and year, with their share of the total."""
    amount = F.col("estimated_amount")
    fact_df = filter_by_currency(star.fact).where(
        (amount > 0) & F.col("pub_year").isNotNull()
    )
    fact_df = fact_df.select(*_UNIT_YEAR_KEYS, "fact_id", "process_code", amount)
    largest_df = get_top_n_per_key(
        fact_df, _UNIT_YEAR_KEYS, [amount.desc(), F.asc("fact_id")], n
    )
    totals_df = fact_df.groupBy(*_UNIT_YEAR_KEYS).agg(
        F.sum(amount).cast("double").alias("year_total")
    )
    return star.describe(
        largest_df.join(totals_df, _UNIT_YEAR_KEYS), _UNIT_COLUMNS, "inner"
    ).select(
        *("unit_code", "pub_year", "position", "unit_name", "fact_id", "process_code"),
        amount,
        (amount.cast("double") / F.col("year_total")).alias("share_of_unit_year"),
    )


def compute_trailing_activity(fact_df: DataFrame, days: int = 90) -> DataFrame:
    """Compute rolling row counts, exact distinct process counts and DOP totals over ``days`` days.

    Returns one row per unit and day that has facts. Each occurrence of a process code opens an
    interval that closes when that day leaves the window or the code occurs again. A code's intervals
    never overlap, so the distinct count is a running sum of start (+1) and end (-1) events.
    """
    day = F.col("day")
    dated_df = fact_df.withColumn("day", F.unix_date("publication_date"))
    dated_df = dated_df.dropna(subset=["unit_key", "day"])
    next_day = F.lead(day).over(
        Window.partitionBy("unit_key", "process_code").orderBy(day)
    )
    start = {"day": day, "codes": F.lit(1)}
    end = {"day": F.col("until"), "codes": F.lit(-1)}
    events_df = (
        dated_df.select("unit_key", "process_code", day)
        .distinct()
        .withColumn("until", F.least(day + days, next_day))
        .select("unit_key", explode_variants([start, end]))
    )
    amounts_df = dated_df.select(
        "unit_key", day, *named(rows=F.lit(1), amount=dop_amount())
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("codes", "rows", "amount"))
    daily_df = (
        union_by_name([events_df, amounts_df]).groupBy("unit_key", day).agg(*sum_exprs)
    )
    cumulative_window = Window.partitionBy("unit_key").orderBy(day)
    trailing_window = cumulative_window.rangeBetween(1 - days, 0)
    activity_df = daily_df.select(
        "unit_key",
        *named(
            publication_date=F.date_from_unix_date(day),
            day_rows=F.col("rows"),
            trailing_rows=F.sum("rows").over(trailing_window),
            trailing_processes=F.sum("codes").over(cumulative_window),
            trailing_dop_total=zero_if_null(F.sum("amount").over(trailing_window)),
        ),
    )
    return activity_df.where(F.col("day_rows") > 0)


def build_name_history(staging_df: DataFrame) -> DataFrame:
    """List each unit's names with their date ranges, flagging the dimension and latest names."""
    name_usage_df = (
        staging_df.dropna(subset="codigo_unidad_compra")
        .groupBy(*named(unit_code=F.col("codigo_unidad_compra"), unit_name=unit_name()))
        .agg(
            *named(
                records=F.count("*"),
                first_date=F.min("fecha_publicacion"),
                last_date=F.max("fecha_publicacion"),
            )
        )
    )
    names_df = materialize(name_usage_df).frame
    recency_key = F.struct(
        F.isnull("last_date"), -F.unix_date("last_date"), -F.col("records"), "unit_name"
    )
    selected_names_df = names_df.groupBy("unit_code").agg(
        *named(greatest=F.max("unit_name"), latest=F.min(recency_key)["unit_name"])
    )
    return join_lookup_table(names_df, selected_names_df, ["unit_code"]).select(
        *names_df.columns,
        *named(
            is_dimension_name=F.col("unit_name") == F.col("greatest"),
            is_latest=F.col("unit_name") == F.col("latest"),
        ),
    )


def cluster_units_by_name(staging_df: DataFrame) -> DataFrame:
    """Cluster unit codes into institutions: connected components of codes that shared a name."""
    name = normalize_name("unidad_compra")
    name_variants_df = (
        staging_df.dropna(subset="codigo_unidad_compra")
        .groupBy(F.col("codigo_unidad_compra").alias("unit_code"), "unidad_compra")
        .count()
        .withColumn("name", F.when(~name.isin("", UNSPECIFIED.upper()), name))
    )
    names_df = materialize(name_variants_df).frame
    code_counts_df = names_df.groupBy("unit_code").agg(F.sum("count").alias("rows"))
    clustered_df = code_counts_df.join(
        linked_groups(names_df, "unit_code", "name"), "unit_code", "left"
    )
    clustered_df = clustered_df.withColumn("group", F.coalesce("group", "unit_code"))
    cluster_stats_df = clustered_df.groupBy("group").agg(
        *named(
            institution_code=F.min("unit_code"),
            institution_codes=F.count("*"),
            institution_rows=F.sum("rows"),
        )
    )
    return join_lookup_table(clustered_df, cluster_stats_df, ["group"]).drop(
        "group", "rows"
    )
