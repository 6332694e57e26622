"""Tests for the cleaning rules and the cleaning job. Invalid values and files are synthetic."""

import csv
from datetime import date
from decimal import Decimal

import pytest

from tendermill.errors import MissingColumnsError, TendermillError
from tendermill.operators.cleaning import CleaningRules, clean, rejected_rows
from tendermill.operators.staging import count_rejections, stage_export, staging_rows
from tendermill.plans.clean_export import CleaningReport, clean_export, read_cleaned
from tendermill.sources.dataset import EXPORT_TABLE
from tendermill.sources.tables import Table
from tests.rows import (
    collect_sorted_values,
    frame,
    raw_row,
    staging_row,
    drop_keys,
    write_csv_file,
)


def make_export_with_amounts(spark, *amounts):
    return frame(
        spark, EXPORT_TABLE, [raw_row(monto_estimado=amount) for amount in amounts]
    )


def test_keeps_only_non_negative_amounts_below_limit(spark):
    raw_df = make_export_with_amounts(
        spark, "0", "-0.001", "100000000000", " 75\t", "75", None, "n.d.", "inf"
    )
    assert collect_sorted_values(clean(raw_df), "monto_estimado") == [0, 75, 75]
    assert dict(
        rejected_rows(raw_df).select("monto_estimado", "removal_reason").collect()
    ) == {
        "-0.001": "Negative amount",
        "100000000000": "Extreme amount (>=100B)",
        "inf": "Extreme amount (>=100B)",
        None: "Null amount",
        "n.d.": "Null amount",
    }


def test_amount_limit_is_configurable(spark):
    raw_df = make_export_with_amounts(spark, "499.99", "500")
    assert collect_sorted_values(
        clean(raw_df, CleaningRules(amount_limit=500)), "monto_estimado"
    ) == [499.99]


def test_casts_valid_row_to_staging_schema(spark):
    raw_df = frame(spark, EXPORT_TABLE, [raw_row(unidad_compra="\xa0Hospital Norte\n")])
    assert staging_rows(stage_export(raw_df)).first().asDict() == staging_row()


def test_invalid_dates_and_flags_become_null_and_null_text_stays_null(spark):
    row = raw_row(
        fecha_publicacion="2025-02-30", dirigido_mipymes="quizás", unidad_compra=None
    )
    cleaned_row = clean(frame(spark, EXPORT_TABLE, [row])).first()
    null_columns = [
        "fecha_publicacion",
        "pub_year",
        "pub_quarter",
        "dirigido_mipymes",
        "unidad_compra",
    ]
    assert [cleaned_row[name] for name in null_columns] == [None] * len(null_columns)


def test_blank_text_is_empty_when_cleaned_and_null_in_staging(spark):
    raw_df = frame(spark, EXPORT_TABLE, [raw_row(modalidad="  ", caratula=" N/A ")])
    assert tuple(clean(raw_df).select("modalidad", "caratula").first()) == ("", "N/A")
    assert tuple(stage_export(raw_df).select("modalidad", "caratula").first()) == (
        None,
        None,
    )


def test_schema_validation_is_case_sensitive_and_reports_all_missing_columns(spark):
    raw_df = (
        frame(spark, EXPORT_TABLE, [raw_row()])
        .drop("url")
        .withColumnRenamed("moneda", "Moneda")
    )
    with pytest.raises(
        MissingColumnsError, match="missing required columns: moneda, url"
    ):
        clean(raw_df)


def test_extra_columns_are_trimmed_by_cleaning_and_dropped_by_staging(spark):
    raw_df = frame(spark, EXPORT_TABLE, [raw_row()]).selectExpr(
        "*", "' x ' AS `nota.interna`", "3 AS lote"
    )
    cleaned_row = clean(raw_df).first()
    assert (cleaned_row["nota.interna"], cleaned_row["lote"]) == ("x", 3)
    assert staging_rows(stage_export(raw_df)).columns == list(staging_row())


def test_accepts_already_typed_columns(spark):
    raw_df = frame(spark, EXPORT_TABLE, [raw_row()])
    typed_df = raw_df.withColumns(
        {
            "monto_estimado": raw_df.monto_estimado.cast("double"),
            "fecha_publicacion": raw_df.fecha_publicacion.cast("date"),
        }
    )
    assert staging_rows(stage_export(typed_df)).first().asDict() == staging_row()


def test_staging_validates_before_rounding_and_measures_length_in_code_points(spark):
    rows = [
        raw_row(monto_estimado="99999999999.999", moneda="😀" * 50),
        raw_row(moneda="x" * 51),
        raw_row(moneda="x" * 51, monto_estimado="-1"),
    ]
    validated_df = stage_export(frame(spark, EXPORT_TABLE, rows))
    assert count_rejections(validated_df) == {
        None: 1,
        "Text too long: moneda": 1,
        "Negative amount": 1,
    }
    assert collect_sorted_values(staging_rows(validated_df), "monto_estimado") == [
        Decimal("100000000000.00")
    ]


def test_job_reports_row_counts_and_quarantines_rejected_rows(spark, tmp_path, caplog):
    title = 'Tubo de 12", "codos"\\\ny llaves'
    rows = [
        raw_row(caratula=title),
        raw_row(monto_estimado="0"),
        raw_row(monto_estimado="-1"),
    ]
    source = write_csv_file(
        tmp_path / "export.csv", [*rows, raw_row(compra_verde="quizás")]
    )
    with open(source, "a") as file:
        file.write("," * 18 + "\n")
    original_bytes = (tmp_path / "export.csv").read_bytes()

    output = str(tmp_path / "cleaned")
    quarantine = str(tmp_path / "quarantine")
    report = clean_export(spark, source, output, quarantine_path=quarantine)

    assert report == CleaningReport(5, 1, 1, 3, 1, {"compra_verde": ["QUIZÁS"]})
    assert "compra_verde" in caplog.text
    cleaned_df = read_cleaned(spark, output)
    assert title in collect_sorted_values(cleaned_df, "caratula")
    assert set(collect_sorted_values(cleaned_df, "fecha_publicacion")) == {
        date(2025, 5, 20)
    }
    reasons = collect_sorted_values(Table(spark, quarantine).read(), "refusal_reason")
    assert reasons == ["Negative amount", "Surplus fields"]
    assert (tmp_path / "export.csv").read_bytes() == original_bytes


def test_unexpected_flag_report_is_exact_for_high_cardinality_column(spark, tmp_path):
    rows = [raw_row(compra_verde=f" v{number:05}") for number in range(20_000)]
    source = write_csv_file(tmp_path / "export.csv", rows + rows[10:2000])
    report = clean_export(spark, source, str(tmp_path / "cleaned"))
    assert report.unexpected_flags == {
        "compra_verde": [f"V{number:05}" for number in range(10)]
    }


def test_unexpected_flag_report_is_exact_for_low_cardinality_column(spark, tmp_path):
    flag_values = [
        "\u00a0añß\t",
        "AÑSS",
        " ",
        *(f"v{number:02}" for number in range(12)),
    ]
    rows = [raw_row(compra_verde=value) for value in flag_values]
    report = clean_export(
        spark, write_csv_file(tmp_path / "in.csv", rows), str(tmp_path / "out")
    )
    expected = ["", "AÑSS", *(f"V{number:02}" for number in range(8))]
    assert report.unexpected_flags == {"compra_verde": expected}


def test_job_matches_columns_by_name_and_preserves_extra_columns(spark, tmp_path):
    reordered_row = dict(reversed(raw_row(codigo_proceso="B").items()))
    extra_columns = {"NOTA": " urgente ", "Url": "otra", "YEAR": "1999"}
    write_csv_file(
        tmp_path / "in" / "a.csv", [raw_row(codigo_proceso="A")], "utf-8-sig"
    )
    write_csv_file(tmp_path / "in" / "b.csv", [reordered_row | extra_columns])
    clean_export(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    part_files = (tmp_path / "out").glob("*.csv")
    output_rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    columns = ("CODIGO_PROCESO", "NOTA", "Url_", "YEAR", "DIRIGIDO_MIPYMES")
    assert sorted([row[name] for name in columns] for row in output_rows) == [
        ["A", "", "", "2025", "True"],
        ["B", "urgente", "otra", "2025", "True"],
    ]


def test_rerun_overwrites_output(spark, tmp_path):
    output = str(tmp_path / "out")
    for code in ("first", "second"):
        source = write_csv_file(
            tmp_path / f"{code}.csv", [raw_row(codigo_proceso=code)]
        )
        clean_export(spark, source, output)
    assert collect_sorted_values(read_cleaned(spark, output), "codigo_proceso") == [
        "second"
    ]


def test_writes_nothing_when_required_columns_are_missing(spark, tmp_path):
    source = write_csv_file(
        tmp_path / "export.csv", [drop_keys(raw_row(), "url", "moneda")]
    )
    with pytest.raises(
        MissingColumnsError, match="missing required columns: MONEDA, URL"
    ):
        clean_export(spark, source, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("name", ["absent.csv", "empty"])
def test_missing_input_raises_file_not_found(spark, tmp_path, name):
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError):
        clean_export(spark, str(tmp_path / name), str(tmp_path / "out"))


def test_output_never_overwrites_input_or_unrelated_files(spark, tmp_path):
    source = write_csv_file(tmp_path / "in" / "part-0.csv", [raw_row()])
    unrelated_file = write_csv_file(tmp_path / "other" / "keep.csv", [raw_row()])
    with pytest.raises(TendermillError, match="overlaps"):
        clean_export(spark, source, str(tmp_path / "in"))
    for target in (unrelated_file, str(tmp_path / "other")):
        with pytest.raises(FileExistsError, match="keep.csv"):
            clean_export(spark, source, target)
    assert len(list(tmp_path.rglob("*.csv"))) == 2
