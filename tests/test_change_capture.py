"""Test change data capture against Python set comparisons. All procurement processes are synthetic."""

from datetime import date
from decimal import Decimal
from itertools import combinations_with_replacement, product

import pytest

from tendermill.reports import reconciliation
from tendermill.reports.reconciliation import capture_changes
from tendermill.schema import STAGING_TABLE
from tendermill.sources.dataset import EXPORT_TABLE
from tests.comparing import assert_same_rows
from tests.rows import collect_sorted_values, frame, raw_row, staging_row

COLUMN_VALUES = {
    "estado_proceso": ["Abierto", "Cerrado", "abierto"],
    "moneda": ["DOP", "EUR", "USD"],
    "monto_estimado": [Decimal("0"), Decimal("9.50"), Decimal("10")],
    "fecha_publicacion": [date(2025, month, 1) for month in (1, 2, 3)],
}


def run_change_capture(spark, new_rows: list[dict], old_rows: list[dict]):
    raw_rows = [
        raw_row(**{k: v if v is None else str(v) for k, v in row.items()})
        for row in new_rows
    ]
    staging_rows = [staging_row(**row) for row in old_rows]
    return capture_changes(
        frame(spark, EXPORT_TABLE, raw_rows), frame(spark, STAGING_TABLE, staging_rows)
    )


def make_rows_with_amounts(code: str | None, *amounts: int) -> list[dict]:
    return [
        {"codigo_proceso": code, "monto_estimado": Decimal(amount)}
        for amount in amounts
    ]


@pytest.mark.parametrize("session", ["spark", "unbroadcast"])
def test_matches_set_comparison_for_all_groups_of_up_to_three_rows(request, session):
    new_rows, old_rows, expected = [], [], []
    for column, values in COLUMN_VALUES.items():
        value_groups = [
            group
            for n in range(4)
            for group in combinations_with_replacement([None, *values], n)
        ]
        for case_id, (new_values, old_values) in enumerate(
            product(value_groups, value_groups)
        ):
            code = f"{column}-{case_id}"
            new_rows += [
                {"codigo_proceso": code, column: value} for value in new_values
            ]
            old_rows += [
                {"codigo_proceso": code, column: value} for value in old_values
            ]
            valid_values = [
                value
                for value in new_values
                if value is not None or column != "monto_estimado"
            ]
            if set(valid_values) != set(old_values):
                change_type = (
                    "gone" if not valid_values else "changed" if old_values else "new"
                )
                flags = [
                    other == column if change_type == "changed" else None
                    for other in COLUMN_VALUES
                ]
                expected.append(
                    (code, change_type, *flags, len(valid_values), len(old_values))
                )
    assert_same_rows(
        run_change_capture(request.getfixturevalue(session), new_rows, old_rows),
        expected,
    )


def test_detects_amount_change_with_same_min_max_alongside_currency_change(spark):
    new_rows = [
        row | {"moneda": "USD"}
        for row in make_rows_with_amounts("A", *range(500), *range(501, 1000))
    ]
    changes_df = run_change_capture(
        spark, new_rows, make_rows_with_amounts("A", *range(1000))
    )
    assert_same_rows(
        changes_df, [("A", "changed", False, True, True, False, 999, 1000)]
    )


def test_ignores_null_codes_and_cleans_only_incoming_rows(spark):
    rows = [{"codigo_proceso": code} for code in (None, "", "N/A", " A")]
    changes_df = run_change_capture(spark, rows, rows).select(
        "codigo_proceso", "change_type"
    )
    assert_same_rows(
        changes_df, [("", "gone"), ("N/A", "gone"), (" A", "gone"), ("A", "new")]
    )
    assert run_change_capture(spark, [], []).isEmpty()


def test_skips_explode_when_min_max_detects_change(spark):
    changes_df = run_change_capture(
        spark,
        make_rows_with_amounts("A", 1, 2, 3),
        make_rows_with_amounts("A", 1, 2, 4),
    )
    assert (
        "posexplode" not in changes_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert collect_sorted_values(changes_df, "amount_changed") == [True]


def test_compares_individual_values_only_when_min_max_is_inconclusive(
    spark, monkeypatch
):
    compared_codes = set()
    original_compare = reconciliation._compare_values

    def spy_compare_values(df, key_column):
        compared_codes.update(collect_sorted_values(df, key_column))
        return original_compare(df, key_column)

    monkeypatch.setattr(reconciliation, "_compare_values", spy_compare_values)
    rows = (
        make_rows_with_amounts("copies", 5, 5, 5)
        + make_rows_with_amounts("two", 1, 2)
        + make_rows_with_amounts("3", 1, 2, 3)
    )
    changes_df = run_change_capture(
        spark, rows + make_rows_with_amounts("new", 1, 2, 3), rows
    )
    assert collect_sorted_values(changes_df, "codigo_proceso") == ["new"]
    assert compared_codes == {"3"}
