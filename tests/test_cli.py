"""End-to-end CLI tests, from source file ingestion to warehouse reports."""

from decimal import Decimal

import pytest

from tendermill.cli import main
from tendermill.schema import FACT_TABLE
from tendermill.sources.dataset import CHANGE_FEED_TABLE
from tendermill.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.rows import collect_sorted_values, frame, raw_row, update_row, write_csv_file


def test_load_commands_run_end_to_end(spark, tmp_path, capsys):
    rows = [
        raw_row(
            codigo_proceso="A", monto_estimado="10", fecha_publicacion="31/12/2024"
        ),
        raw_row(codigo_proceso="B", monto_estimado="30"),
        raw_row(codigo_proceso="C", monto_estimado="5000"),
    ]
    export_path = write_csv_file(tmp_path / "export.csv", rows)
    cleaned_path, warehouse_path, measures_path, yearly_kpis_path = (
        str(tmp_path / name) for name in "cwmy"
    )
    for command in (
        f"clean {export_path} {cleaned_path} --amount-limit 1000 --date-format dd/MM/yyyy",
        f"create-warehouse {warehouse_path}",
        f"load-staging {warehouse_path} {cleaned_path} --strict",
        f"refresh-star {warehouse_path}",
        f"check {warehouse_path} --strict",
        f"measures {warehouse_path} --show dop_total --by unit_code --where pub_year=2025"
        f" --save {measures_path}",
        f"query yearly_kpis {warehouse_path} --save {yearly_kpis_path}",
    ):
        assert main(command.split()) == 0
    assert "rows_removed=1" in capsys.readouterr().out
    assert_same_rows(spark.read.parquet(measures_path), [(7, Decimal("30.00"))])
    expected = [(2024, 1, 1, Decimal("10.00")), (2025, 1, 1, Decimal("30.00"))]
    assert_same_rows(spark.read.parquet(yearly_kpis_path), expected)


def test_resumes_full_refresh_and_applies_incremental_changes(spark, tmp_path, capsys):
    rows = [
        raw_row(codigo_proceso="A"),
        raw_row(codigo_proceso="A"),
        raw_row(monto_estimado="-1"),
    ]
    export_path = write_csv_file(tmp_path / "export.csv", rows)
    with open(export_path, "a") as file:
        file.write("x," * 30 + "\n")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    feed_path = str(tmp_path / "feed")
    frame(spark, CHANGE_FEED_TABLE, [update_row(1, codigo_proceso="B")]).write.parquet(
        feed_path
    )
    for command in (
        f"full-refresh {warehouse.location} {export_path} --run-id july --stop-after staging",
        f"full-refresh {warehouse.location} {export_path} --run-id july",
        f"account {warehouse.location}",
        f"apply-changes {warehouse.location} {feed_path}",
        f"restore-grain {warehouse.location}",
        f"compact {warehouse.location} {FACT_TABLE}",
        f"stream unmapped-members {warehouse.location} {feed_path}",
    ):
        assert main(command.split()) == 0
    assert "Negative amount" in capsys.readouterr().out
    assert collect_sorted_values(warehouse[FACT_TABLE], "process_code") == ["A", "B"]
    assert collect_sorted_values(
        warehouse["quarantine_malformed"], "refusal_reason"
    ) == ["Surplus fields"]
    assert warehouse["unmapped_members"].isEmpty()


def test_lists_queries_with_descriptions(spark, capsys):
    assert main(["queries"]) == 0
    assert "yearly_kpis: Facts, processes and DOP total" in capsys.readouterr().out


def test_reports_invalid_input_without_traceback(spark, tmp_path, capsys):
    assert main(["refresh-star", str(tmp_path)]) == 1
    assert "create-warehouse" in capsys.readouterr().err


def test_unknown_filter_attribute_raises_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["measures", "warehouse", "--where", "colour=red"])
    assert "ATTRIBUTE=VALUE" in capsys.readouterr().err
