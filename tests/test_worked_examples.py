"""Check report output on a small dataset against hand-calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest

from tendermill.catalog import all_queries
from tendermill.schema import FACT_TABLE, MODALITY_TABLE, STAGING_TABLE, UNIT_TABLE
from tendermill.sources.dataset import EXPORT_TABLE, FX_RATES_TABLE
from tests.comparing import assert_same_rows
from tests.rows import fact_row, raw_row, staging_row, write_dataset

TABLES = {
    UNIT_TABLE: [(1, 7, "Norte"), (2, 8, "Sur")],
    MODALITY_TABLE: [(1, "Subasta", "Ninguna"), (2, "Sorteo", "Ninguna")],
    FACT_TABLE: [
        fact_row(1, "100", process_code="A", is_mipymes=True),
        fact_row(2, "100", process_code="A", modality_key=2),
        fact_row(3, "50", process_code="B", modality_key=2),
        fact_row(4, "250", process_code="C"),
        fact_row(
            5, "40", process_code="D", pub_year=2024, publication_date=date(2024, 1, 9)
        ),
        fact_row(6, "900", process_code="E", unit_key=2),
        fact_row(7, "2", process_code="F", unit_key=2, currency="USD"),
        fact_row(8, "3", process_code="G", unit_key=9, currency="EUR"),
    ],
    FX_RATES_TABLE: [
        (1, "USD", date(2025, 1, 1), Decimal(50)),
        (2, "USD", date(2025, 6, 1), Decimal(70)),
    ],
    STAGING_TABLE: [
        staging_row(codigo_proceso=code, monto_estimado=Decimal(amount))
        for code, amount in [("A", 100), ("B", 50), ("C", 200), ("H", 1), (None, 5)]
    ],
    EXPORT_TABLE: [
        raw_row(codigo_proceso="A", monto_estimado="100"),
        raw_row(
            codigo_proceso=" A", monto_estimado="100.00", unidad_compra="Otro nombre"
        ),
        raw_row(codigo_proceso="B", monto_estimado="60", estado_proceso="Cerrado"),
        raw_row(codigo_proceso="C", monto_estimado="-1", fecha_publicacion="ayer"),
        raw_row(
            codigo_proceso="N",
            monto_estimado="2e9",
            codigo_unidad_compra="8.0",
            moneda="USD",
        ),
        raw_row(
            codigo_proceso="",
            monto_estimado="1e8",
            codigo_unidad_compra="",
            compra_verde="x",
        ),
    ],
}

NULL_COMPARISON = (None, None, None, None)
STATS_WITH_OUTLIER = (4, 100_000_260.0, 25_000_065.0, 100.0)

EXPECTED = {
    "unit_year_scorecard": [
        (7, 2024, "Norte", 1, 0, Decimal("40.00"), 40.0, 0.0, "Subasta", 1),
        (7, 2025, "Norte", 3, 1, Decimal("500.00"), 100.0, 1 / 3, "Sorteo", 2),
        (8, 2025, "Sur", 2, 0, Decimal("900.00"), 900.0, 0.0, "Subasta", 1),
    ],
    "largest_processes_per_unit": [
        (7, 2024, 1, "Norte", 5, "D", Decimal("40.00"), 1.0),
        (7, 2025, 1, "Norte", 4, "C", Decimal("250.00"), 0.5),
        (7, 2025, 2, "Norte", 1, "A", Decimal("100.00"), 0.2),
        (7, 2025, 3, "Norte", 2, "A", Decimal("100.00"), 0.2),
        (8, 2025, 1, "Sur", 6, "E", Decimal("900.00"), 1.0),
    ],
    "export_change_capture": [
        ("B", "changed", True, False, True, False, 1, 1),
        ("C", "gone", *NULL_COMPARISON, 0, 1),
        ("H", "gone", *NULL_COMPARISON, 0, 1),
        ("N", "new", *NULL_COMPARISON, 1, 0),
    ],
    "staging_fact_differences": [
        ("A", "row_count", 1, 2, Decimal("100.00"), Decimal("200.00")),
        ("C", "amount", 1, 1, Decimal("200.00"), Decimal("250.00")),
        ("D", "only_fact", 0, 1, Decimal("0.00"), Decimal("40.00")),
        ("E", "only_fact", 0, 1, Decimal("0.00"), Decimal("900.00")),
        ("F", "only_fact", 0, 1, Decimal("0.00"), Decimal("0.00")),
        ("G", "only_fact", 0, 1, Decimal("0.00"), Decimal("0.00")),
        ("H", "only_staging", 1, 0, Decimal("1.00"), Decimal("0.00")),
        (None, "only_staging", 1, 0, Decimal("5.00"), Decimal("0.00")),
    ],
    "threshold_sensitivity": [
        (10**8, 3, 2, 3, 260.0, 260 / 3, 100.0),
        (10**9, 4, 1, *STATS_WITH_OUTLIER),
        *((10**exponent, 5, 0, *STATS_WITH_OUTLIER) for exponent in (10, 11, 12)),
    ],
    "unit_data_quality": [
        (7, 4, 1, 1, 0, 0, 1, 2),
        (8, 1, 0, 0, 0, 0, 0, 1),
        (None, 1, 0, 0, 1, 1, 0, 1),
    ],
    "fx_yearly_totals": [
        (2024, 1, 0, 1, Decimal("40.00"), Decimal("40.00"), None),
        (2025, 7, 1, 1, Decimal("1400.00"), Decimal("1500.00"), 30.0),
    ],
    "cross_layer_reconciliation": [
        ("dop_count", 4.0, 3.0, 2.0, False),
        ("dop_total", 100_000_260.0, 260.0, 260.0, False),
        ("dop_mean", 25_000_065.0, 260 / 3, 260 / 3, False),
        ("dop_median", 100.0, 100.0, 100.0, True),
        ("dop_share", 4 / 5, 3 / 4, 2 / 3, False),
    ],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("example"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_values(spark, example_dir, name):
    assert_same_rows(all_queries()[name](spark, example_dir), EXPECTED[name])
