"""Dashboard measures, each defined once and evaluated for any grouping and filters.

A measure's own filter overrides any filter or grouping on the same column. For example, the DOP
total is unchanged in a USD group or under a USD filter. Each group is computed from its own facts,
since distinct counts, medians and ratios are non-additive and cannot be rolled up.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.functions.amounts import DOP, total
from tendermill.operators.joins import join_groups
from tendermill.operators.quantiles import exact_median
from tendermill.operators.repeats import filter_duplicate_candidates
from tendermill.operators.reshape import (
    create_literal_df,
    named,
    explode_variants,
    combine_by_keys,
)
from tendermill.operators.star import StarSchema

# Attribute -> a predicate, a collection of allowed values, or a single allowed value.
Filters = Mapping[str, object]
GroupingLevels = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class Measure:
    """An aggregate over the facts that match ``where``.

    ``rows`` counts facts, ``processes`` counts distinct process codes and ``amounts`` counts
    non-null amounts. ``total`` and ``median`` are the sum and median of those amounts.
    """

    aggregate: Literal["rows", "processes", "amounts", "total", "median"]
    where: Filters = field(default_factory=dict)


@dataclass(frozen=True)
class Ratio:
    """The ratio of two measures; null if the denominator is zero or null."""

    numerator: str
    denominator: str


MeasureCatalog = Mapping[str, Measure | Ratio]

# Aggregate -> its input column in the fact table. Row counts need no input column.
AGGREGATE_INPUT_COLUMNS = {
    "processes": "process_code",
    "amounts": "estimated_amount",
    "total": "estimated_amount",
    "median": "estimated_amount",
}

MEASURES: MeasureCatalog = {
    "records": Measure("rows"),
    "total_processes": Measure("processes"),
    "dop_processes": Measure("processes", {"currency": DOP}),
    "dop_amounts": Measure("amounts", {"currency": DOP}),
    "dop_total": Measure("total", {"currency": DOP}),
    "dop_mean": Ratio("dop_total", "dop_amounts"),
    "dop_median": Measure("median", {"currency": DOP}),
    "dop_share": Ratio("dop_processes", "total_processes"),
    "mipymes_share": Ratio("mipymes_processes", "total_processes"),
    "mipymes_processes": Measure("processes", {"is_mipymes": True}),
    "mipymes_women_processes": Measure("processes", {"is_mipymes_women": True}),
    "green_processes": Measure("processes", {"is_green_purchase": True}),
    "joint_processes": Measure("processes", {"is_joint_purchase": True}),
}


def resolve_base_measures(
    names: Sequence[str], catalog: MeasureCatalog = MEASURES
) -> dict[str, Measure]:
    """Resolve measure names to base measures, expanding ratios into their operands."""
    base_measures = {}
    for name in names:
        if name not in catalog:
            raise ValueError(
                f"Unknown measure {name}; choose from {', '.join(catalog)}"
            )
        measure = catalog[name]
        if isinstance(measure, Ratio):
            base_measures |= resolve_base_measures(
                [measure.numerator, measure.denominator], catalog
            )
        else:
            base_measures[name] = measure
    return base_measures


def evaluate_measures(
    star: StarSchema,
    measures: Sequence[str],
    by: Sequence[str] = (),
    filters: Filters | None = None,
    catalog: MeasureCatalog = MEASURES,
) -> DataFrame:
    """Evaluate measures over the facts matching ``filters``, grouped by the ``by`` attributes."""
    return evaluate_measures_by_level(
        star, measures, {"only": by}, filters, catalog
    ).drop("level")


def evaluate_measures_by_level(
    star: StarSchema,
    measures: Sequence[str],
    levels: GroupingLevels,
    filters: Filters | None = None,
    catalog: MeasureCatalog = MEASURES,
) -> DataFrame:
    """Evaluate measures for several named grouping sets at once.

    The result has ``level``, every grouping attribute (null outside its levels) and the measures.
    """
    filters = filters or {}
    base_measures = resolve_base_measures(measures, catalog)
    context_attributes = {*_get_grouping_attributes(levels), *filters}

    measures_without_overrides: dict[str, Measure] = {}
    measures_by_overrides = {frozenset(): measures_without_overrides}
    for name, measure in base_measures.items():
        measures_by_overrides.setdefault(
            frozenset(context_attributes.intersection(measure.where)), {}
        )[name] = measure
    if all(
        measure.aggregate == "median" for measure in measures_without_overrides.values()
    ):
        # Add a row count so that every group with facts appears in the result.
        measures_without_overrides["_rows"] = Measure("rows")

    # Pre-filtering to duplicate codes is only worthwhile when they are used in multiple groupings.
    num_groupings = sum(
        len(levels)
        for measure_group in measures_by_overrides.values()
        if _filter_measures_by_aggregate(measure_group, "processes")
    )
    duplicate_candidates_df = (
        filter_duplicate_candidates(star.fact, "process_code")
        if num_groupings > 1
        else star.fact
    )

    def aggregate_with_overrides(overrides: frozenset[str]) -> DataFrame:
        effective_levels = {
            name: [a for a in by if a not in overrides] for name, by in levels.items()
        }
        effective_filters = {
            a: criterion for a, criterion in filters.items() if a not in overrides
        }
        return _aggregate_measures(
            star,
            duplicate_candidates_df,
            measures_by_overrides[overrides],
            effective_levels,
            effective_filters,
        )

    result_df, *override_dfs = map(aggregate_with_overrides, measures_by_overrides)
    for override_df in override_dfs:
        result_df = join_groups(
            result_df,
            override_df,
            [key for key in override_df.columns if key not in base_measures],
        )
    measure_exprs = {name: _value(name, catalog) for name in measures}
    return result_df.select(
        "level", *_get_grouping_attributes(levels), *named(**measure_exprs)
    )


def _get_grouping_attributes(levels: GroupingLevels) -> list[str]:
    return list(dict.fromkeys(attribute for by in levels.values() for attribute in by))


def _build_filter_condition(filters: Filters) -> Column:
    def build_predicate(attribute: str, criterion: object) -> Column:
        if isinstance(criterion, Column):
            return criterion
        if isinstance(criterion, Collection) and not isinstance(criterion, str):
            return F.col(attribute).isin(list(criterion))
        return F.col(attribute).eqNullSafe(criterion)

    return reduce(
        lambda acc, entry: acc & build_predicate(*entry), filters.items(), F.lit(True)
    )


def _value(name: str, catalog: MeasureCatalog) -> Column:
    measure = catalog[name]
    if isinstance(measure, Ratio):
        operands = (measure.numerator, measure.denominator)
        return F.try_divide(
            *(_value(operand, catalog).cast("double") for operand in operands)
        )
    return (
        F.col(name)
        if measure.aggregate in ("total", "median")
        else F.coalesce(name, F.lit(0))
    )


def _expand_grouping_levels(df: DataFrame, levels: GroupingLevels) -> DataFrame:
    """Emit each row once per level, with nulls for attributes outside that level's grouping set."""
    attributes = _get_grouping_attributes(levels)
    if attributes and len(levels) == 1:
        return df.withColumn("level", F.lit(*levels))
    null_columns = {
        name: F.lit(None).cast(df.schema[name].dataType) for name in attributes
    }
    exploded_levels = explode_variants(
        {"level": F.lit(level)} | null_columns | {name: F.col(name) for name in by}
        for level, by in levels.items()
    )
    return df.select(
        exploded_levels, *(name for name in df.columns if name not in attributes)
    )


def _filter_measures_by_aggregate(
    measures: Mapping[str, Measure], *aggregates: str
) -> dict[str, Measure]:
    return {
        name: measure
        for name, measure in measures.items()
        if measure.aggregate in aggregates
    }


def _aggregate_measures(
    star: StarSchema,
    duplicate_candidates_df: DataFrame,
    measures: Mapping[str, Measure],
    levels: GroupingLevels,
    filters: Filters,
) -> DataFrame:
    """Compute each kind of aggregate in its own plan, reading and shuffling only what it needs.

    Distinct counts are row counts minus the duplicates in ``duplicate_candidates_df``, which must
    include every fact whose process code occurs more than once.
    """
    attributes = _get_grouping_attributes(levels)
    required_attributes = [
        *attributes,
        *filters,
        *(name for m in measures.values() for name in m.where),
    ]

    def join_and_filter(fact_df: DataFrame) -> DataFrame:
        return star.describe(fact_df, required_attributes).where(
            _build_filter_condition(filters)
        )

    filtered_df = join_and_filter(star.fact)
    aggregate_dfs = [
        _aggregate_median(filtered_df, name, m, levels)
        for name, m in _filter_measures_by_aggregate(measures, "median").items()
    ]
    if additive_measures := _filter_measures_by_aggregate(
        measures, "rows", "processes", "amounts", "total"
    ):
        aggregate_dfs.append(
            _aggregate_additive_measures(filtered_df, additive_measures, levels)
        )
    if distinct_measures := _filter_measures_by_aggregate(measures, "processes"):
        aggregate_dfs.append(
            _count_duplicate_rows(
                join_and_filter(duplicate_candidates_df), distinct_measures, levels
            )
        )
    if grand_totals := [{"level": level} for level, by in levels.items() if not by]:
        # A grand total is reported even when there are no facts.
        aggregate_dfs.append(
            create_literal_df(filtered_df.sparkSession, grand_totals, "level string")
        )
    keys = ["level", *attributes]
    combined_df = (
        combine_by_keys(aggregate_dfs, keys)
        if len(aggregate_dfs) > 1
        else aggregate_dfs[0]
    )
    distinct_count_exprs = {
        name: f"{name} - coalesce({name}_surplus, 0) AS {name}"
        for name in distinct_measures
    }
    return combined_df.selectExpr(
        *keys, *(distinct_count_exprs.get(name, name) for name in measures)
    )


def _build_measure_input(measure: Measure) -> Column:
    """Build a measure's input expression, which is null for rows that do not match its filter."""
    return F.when(
        _build_filter_condition(measure.where),
        F.expr(AGGREGATE_INPUT_COLUMNS.get(measure.aggregate, "1")),
    )


def _aggregate_median(
    fact_df: DataFrame, name: str, measure: Measure, levels: GroupingLevels
) -> DataFrame:
    attributes = _get_grouping_attributes(levels)
    filtered_df = fact_df.where(_build_filter_condition(measure.where))
    amounts_df = filtered_df.selectExpr(
        *attributes, f"{AGGREGATE_INPUT_COLUMNS['median']} AS amount"
    )
    return exact_median(
        _expand_grouping_levels(amounts_df, levels),
        ["level", *attributes],
        "amount",
        name,
    )


def _aggregate_additive_measures(
    fact_df: DataFrame, measures: Mapping[str, Measure], levels: GroupingLevels
) -> DataFrame:
    """Compute counts and totals at the finest grain, then roll them up to each level."""
    partial_aggs, rollup_aggs = {}, {}
    for name, measure in measures.items():
        is_total = measure.aggregate == "total"
        partial_aggs[name] = (F.sum if is_total else F.count)(
            _build_measure_input(measure)
        )
        rollup_aggs[name] = total(name) if is_total else F.sum(name)
    attributes = _get_grouping_attributes(levels)
    expanded_df = _expand_grouping_levels(
        fact_df.groupBy(*attributes).agg(*named(**partial_aggs)), levels
    )
    return expanded_df.groupBy("level", *attributes).agg(*named(**rollup_aggs))


def _count_duplicate_rows(
    fact_df: DataFrame, measures: Mapping[str, Measure], levels: GroupingLevels
) -> DataFrame:
    """Count duplicates per group and measure, excluding each process code's first occurrence.

    Groups by code once, since multiple ``count_distinct`` calls would each replicate every row.
    """
    attributes = _get_grouping_attributes(levels)
    process_code = F.col("process_code").alias("_code")
    count_exprs = {
        name: F.count(_build_measure_input(measure))
        for name, measure in measures.items()
    }
    code_counts_df = fact_df.groupBy(*attributes, process_code).agg(
        *named(**count_exprs)
    )
    if len(levels) > 1:
        # Each code now has one row per attribute combination, regardless of its frequency.
        # Repartitioning by code lets every level aggregate those rows without another shuffle.
        code_counts_df = (
            _expand_grouping_levels(code_counts_df.repartition("_code"), levels)
            .groupBy("level", *attributes, "_code")
            .agg(*(F.sum(name).alias(name) for name in count_exprs))
        )
    else:
        code_counts_df = _expand_grouping_levels(code_counts_df, levels)
    duplicate_count_exprs = (
        F.expr(f"sum(greatest({name} - 1, 0)) AS {name}_surplus")
        for name in count_exprs
    )
    return code_counts_df.groupBy("level", *attributes).agg(*duplicate_count_exprs)
