"""Test measures with groupings and filters, especially when a measure's condition overrides them."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tendermill.operators.measures import (
    MEASURES,
    Measure,
    Ratio,
    evaluate_measures,
    evaluate_measures_by_level,
)
from tendermill.operators.star import StarSchema
from tendermill.schema import FACT_TABLE, STATUS_TABLE
from tests.comparing import assert_same_rows
from tests.rows import fact_row, frame


@pytest.fixture(scope="module")
def star(spark) -> StarSchema:
    facts = [
        fact_row(1, "10", is_mipymes=True),
        fact_row(2, "30", status_key=2),
        fact_row(3, "7", currency="USD"),
        fact_row(4, "80", process_code="P1", pub_year=2024, status_key=None),
    ]
    statuses = [(1, "Abierto"), (2, "Anulado")]
    return StarSchema(
        {
            FACT_TABLE: frame(spark, FACT_TABLE, facts),
            STATUS_TABLE: frame(spark, STATUS_TABLE, statuses),
        }
    )


def test_measure_condition_overrides_only_filter_on_same_column(star):
    measures = [
        "total_processes",
        "dop_total",
        "dop_median",
        "dop_share",
        "mipymes_processes",
    ]
    result_df = evaluate_measures(
        star, measures, filters={"currency": "USD", "pub_year": 2025}
    )
    assert_same_rows(result_df, [(1, Decimal("40.00"), 20.0, 2.0, 0)])


def test_measure_condition_overrides_grouping(star):
    result_df = evaluate_measures(star, ["dop_median"], by=["currency"])
    assert_same_rows(result_df, [("DOP", 30.0), ("USD", 30.0)])


def test_filter_matching_no_rows_still_returns_total_row(star):
    result_df = evaluate_measures(
        star, ["records", "dop_total", "dop_share"], filters={"currency": "EUR"}
    )
    assert_same_rows(result_df, [(0, Decimal("120.00"), None)])


def test_distinct_process_count_is_computed_per_grouping_level(star):
    result_df = evaluate_measures_by_level(
        star, ["total_processes"], {"all": [], "year": ["pub_year"]}
    )
    assert_same_rows(
        result_df, [("all", None, 3), ("year", 2024, 1), ("year", 2025, 3)]
    )


@pytest.mark.parametrize(
    ("wanted", "records"),
    [("Abierto", 2), (["Abierto", "Anulado"], 3), ([], 0), (None, 1)],
)
def test_filter_accepts_scalar_or_list(star, wanted, records):
    assert (
        evaluate_measures(star, ["records"], filters={"status_name": wanted})
        .first()
        .records
        == records
    )


def test_filter_accepts_column_expression(star):
    filters = {"status_name": F.col("status_name") != "Anulado"}
    assert evaluate_measures(star, ["records"], filters=filters).first().records == 2


def test_supports_grouping_by_aggregated_columns(star):
    group_cols = ["process_code", "estimated_amount"]
    result_df = evaluate_measures(
        star, ["total_processes", "dop_median"], group_cols, {"process_code": "P1"}
    )
    expected = [("P1", Decimal("10.00"), 1, 10.0), ("P1", Decimal("80.00"), 1, 80.0)]
    assert_same_rows(result_df, expected)


def test_catalog_supports_custom_measures(star):
    catalog = MEASURES | {
        "annulled": Measure("processes", {"status_name": "Anulado"}),
        "annulled_share": Ratio("annulled", "total_processes"),
    }
    assert evaluate_measures(star, ["annulled_share"], catalog=catalog).first()[
        0
    ] == pytest.approx(1 / 3)


def test_unknown_measure_raises_value_error(star):
    with pytest.raises(ValueError, match="Unknown measure spend"):
        evaluate_measures(star, ["spend"])
