"""Tests for the star schema full refresh, its validation checks and resuming interrupted runs."""

from pathlib import Path

import pytest

from tendermill.errors import DataQualityError, ReconciliationError, UnmappedMemberError
from tendermill.operators.cleaning import CleaningRules
from tendermill.operators.constraints import constraint_violations, require_constraints
from tendermill.operators.dimensions import (
    build_dimension_members,
    validate_member_mappings,
    unmapped_members,
)
from tendermill.operators.star import DIMENSION_KEYS, StarSchema
from tendermill.plans import queries
from tendermill.plans.check_warehouse import QUALITY_REPORT_TABLE
from tendermill.plans.clean_export import Export
from tendermill.plans.full_refresh import (
    CLEANED_TABLE,
    OVERLONG_QUARANTINE_TABLE,
    REJECTED_QUARANTINE_TABLE,
    FullRefresh,
    count_rows_by_outcome,
)
from tendermill.plans.lineage import build_lineage_graph, record_lineage
from tendermill.plans.refresh_star import (
    FACT_QUARANTINE_TABLE,
    StarRefreshReport,
    validate_and_prepare_facts,
    refresh_star,
)
from tendermill.reports.star_checks import count_orphan_facts
from tendermill.schema import (
    FACT_TABLE,
    MODALITY_TABLE,
    STAGING_TABLE,
    STATUS_TABLE,
    TABLE_SCHEMAS,
    UNIT_TABLE,
)
from tendermill.sources.dataset import EXPORT_TABLE, Dataset
from tendermill.sources.warehouse import Warehouse
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.rows import (
    collect_sorted_values,
    fact_row,
    overwrite_tables,
    frame,
    raw_row,
    staging_row,
    write_csv_file,
)
from tests.stopping import stopped_after

RAW_ROWS = [
    raw_row(),
    raw_row(codigo_unidad_compra="8", tipo_excepcion=None),
    raw_row(monto_estimado="-5"),
    raw_row(moneda="x" * 51),
    raw_row(codigo_unidad_compra="s/c"),
]


def test_refreshed_star_matches_staging_rows(spark, awkward_dir):
    facts_df = queries.refresh_star(spark, awkward_dir)
    expected_sql = "FROM $refreshed_star_without_keys"
    assert_matches_sql(
        facts_df.drop("fact_id", *DIMENSION_KEYS), awkward_dir, expected_sql
    )

    rows = facts_df.collect()
    assert len({row.fact_id for row in rows} - {None}) == len(rows)
    for pairs in (
        {(row.unit_key, row.unit_code) for row in rows},
        {(row.modality_key, (row.modality_name, row.exception_type)) for row in rows},
        {(row.status_key, row.status_name) for row in rows},
    ):
        surrogate_keys, natural_keys = zip(*pairs)
        assert len(set(surrogate_keys) - {None}) == len(set(natural_keys)) == len(pairs)


def test_dry_run_refresh_requires_only_staging_table(spark, tmp_path):
    frame(spark, STAGING_TABLE, [staging_row()]).write.parquet(
        str(tmp_path / f"{STAGING_TABLE}.parquet")
    )
    assert queries.refresh_star(spark, str(tmp_path)).count() == 1


def test_surrogate_keys_do_not_depend_on_partitioning(spark, scattered, awkward_dir):
    repartitioned_df = Dataset(scattered, awkward_dir)[STAGING_TABLE].repartition(9)
    assert_same_rows(
        build_dimension_members(repartitioned_df),
        build_dimension_members(Dataset(spark, awkward_dir)[STAGING_TABLE]),
    )


def test_missing_attributes_use_defaults_without_dropping_rows(warehouse):
    blank_row = staging_row(
        unidad_compra=None, modalidad="", tipo_excepcion=None, estado_proceso=None
    )
    overwrite_tables(
        warehouse, {STAGING_TABLE: [staging_row(unidad_compra="Alcaldía"), blank_row]}
    )
    for _ in range(2):
        assert refresh_star(warehouse) == StarRefreshReport(
            fact_rows=2, quarantined_rows=0
        )
    assert collect_sorted_values(warehouse[UNIT_TABLE], "unit_name") == [
        "No especificado"
    ]
    assert collect_sorted_values(warehouse[MODALITY_TABLE], "exception_type") == [
        "Ninguna",
        "No especificado",
    ]
    assert collect_sorted_values(warehouse[STATUS_TABLE], "status_name") == [
        "Abierto",
        "Desconocido",
    ]


def test_rows_without_codes_are_quarantined(warehouse):
    rows = [
        staging_row(),
        staging_row(codigo_proceso=None),
        staging_row(codigo_unidad_compra=None),
    ]
    overwrite_tables(warehouse, {STAGING_TABLE: rows})
    assert refresh_star(warehouse) == StarRefreshReport(fact_rows=1, quarantined_rows=2)
    reasons = collect_sorted_values(warehouse[FACT_QUARANTINE_TABLE], "refusal_reason")
    assert reasons == ["Null process code", "Null unit code"]


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        ({"codigo_unidad_compra": None}, "error 50001"),
        ({"codigo_proceso": None}, "no process code"),
        ({"codigo_proceso": "x" * 256}, "codigo_proceso max_length"),
    ],
)
def test_strict_refresh_raises_and_preserves_existing_tables(warehouse, fault, message):
    overwrite_tables(
        warehouse,
        {
            STAGING_TABLE: [staging_row(**fault)],
            FACT_TABLE: [fact_row(9)],
            UNIT_TABLE: [(1, 70, "Old")],
        },
    )
    with pytest.raises(DataQualityError, match=message):
        refresh_star(warehouse, strict=True)
    assert collect_sorted_values(warehouse[FACT_TABLE], "fact_id") == [9]
    assert collect_sorted_values(warehouse[UNIT_TABLE], "unit_name") == ["Old"]


def test_collation_merges_members_differing_in_case_or_trailing_spaces(warehouse):
    statuses = ["Abierto", "ABIERTO", "Abierto  ", "Cerrado"]
    overwrite_tables(
        warehouse,
        {STAGING_TABLE: [staging_row(estado_proceso=status) for status in statuses]},
    )
    assert refresh_star(warehouse, collation="UNICODE_CI_RTRIM").fact_rows == 4
    assert collect_sorted_values(warehouse[FACT_TABLE], "status_key") == [1, 1, 1, 2]
    assert warehouse[STATUS_TABLE].dtypes == [
        ("status_key", "bigint"),
        ("status_name", "string"),
    ]


def test_unmapped_members_raise_distinct_error_code_per_dimension(spark):
    dimensions = {
        UNIT_TABLE: frame(spark, UNIT_TABLE, [(1, 7, "Hospital Norte")]),
        MODALITY_TABLE: frame(spark, MODALITY_TABLE, [(1, "Subasta", "Ninguna")]),
        STATUS_TABLE: frame(spark, STATUS_TABLE, [(1, "Abierto")]),
    }
    row_overrides = [
        {},
        {"codigo_unidad_compra": 8},
        {"tipo_excepcion": "Otra"},
        {"estado_proceso": ""},
    ]
    staging_df = frame(
        spark, STAGING_TABLE, [staging_row(**overrides) for overrides in row_overrides]
    )
    with pytest.raises(UnmappedMemberError) as exc_info:
        validate_and_prepare_facts(staging_df, dimensions)
    assert exc_info.value.error_codes == [50001, 50002, 50003]

    with pytest.raises(UnmappedMemberError) as exc_info:
        validate_member_mappings(
            unmapped_members(staging_df, dimensions), guards=["unit", "status"]
        )
    assert exc_info.value.error_codes == [50001, 50003]
    validate_member_mappings(
        unmapped_members(frame(spark, STAGING_TABLE, [staging_row()]), dimensions)
    )


def test_violations_are_detected_for_every_constraint_type(warehouse):
    require_constraints(warehouse)
    overwrite_tables(
        warehouse,
        {
            UNIT_TABLE: [(1, 7, "A"), (1, 8, None)],
            MODALITY_TABLE: [(1, "Subasta", "Ninguna")],
            STATUS_TABLE: [(1, "x" * 256)],
            FACT_TABLE: [fact_row(1), fact_row(2, unit_key=None, modality_key=5)],
        },
    )
    assert_same_rows(
        constraint_violations(warehouse).where("violations > 0"),
        [
            (UNIT_TABLE, "unit_key", "unique", 1),
            (UNIT_TABLE, "unit_name", "not_null", 1),
            (STATUS_TABLE, "status_name", "max_length", 1),
            (FACT_TABLE, "modality_key", "foreign_key", 1),
        ],
    )
    with pytest.raises(
        DataQualityError, match="unit_key unique.*modality_key foreign_key"
    ):
        require_constraints(warehouse)


def test_interrupted_run_resumes_without_rerunning_completed_stages(spark, warehouse):
    raw_df = frame(spark, EXPORT_TABLE, RAW_ROWS)
    overwrite_tables(warehouse, {UNIT_TABLE: [(1, 70, "Old")]})
    FullRefresh(warehouse, raw_df).run(stop_after="dimensions")
    warehouse.table(FACT_TABLE).draft(
        frame(spark, FACT_TABLE, [fact_row(1, process_code="half-written")])
    )
    assert collect_sorted_values(warehouse[UNIT_TABLE], "unit_name") == ["Old"]
    (draft_dir,) = warehouse.table(CLEANED_TABLE).unused_folders()
    files_before_restart = sorted(
        file.name for file in Path(draft_dir).glob("kept=true/part-*")
    )

    restarted = Warehouse(spark, warehouse.location, warehouse.run_id)
    counts = FullRefresh(restarted, raw_df).run()

    expected = {
        CLEANED_TABLE: 4,
        REJECTED_QUARANTINE_TABLE: 1,
        OVERLONG_QUARANTINE_TABLE: 1,
        STAGING_TABLE: 3,
        FACT_QUARANTINE_TABLE: 1,
        FACT_TABLE: 2,
    }
    assert {name: counts[name] for name in expected} == expected
    assert restarted.table(CLEANED_TABLE).files() == files_before_restart
    assert "half-written" not in collect_sorted_values(
        restarted[FACT_TABLE], "process_code"
    )
    assert tuple(count_orphan_facts(restarted).first()) == (0, 0, 0)
    assert restarted[QUALITY_REPORT_TABLE].first().row_difference == 1


def test_interrupted_publish_keeps_facts_mapped_to_correct_units(spark, warehouse):
    overwrite_tables(
        warehouse,
        {
            UNIT_TABLE: [(1, 7, "Hospital Norte")],
            FACT_TABLE: [fact_row(1, process_code="7")],
        },
    )
    rows = [raw_row(codigo_proceso=code, codigo_unidad_compra=code) for code in "37"]
    with stopped_after(25):
        FullRefresh(warehouse, frame(spark, EXPORT_TABLE, rows)).run()

    restarted = Warehouse(spark, warehouse.location, warehouse.run_id)
    for _ in range(2):
        facts_df = StarSchema(restarted).flattened().select("process_code", "unit_code")
        assert_same_rows(facts_df, [("3", 3), ("7", 7)])
        FullRefresh(restarted, frame(spark, EXPORT_TABLE, rows)).run(
            stop_after="publish"
        )


def test_small_fact_table_is_written_as_one_file_per_year_partition(spark, warehouse):
    rows = [
        staging_row(codigo_proceso=str(n), pub_year=2020 + n % 3) for n in range(90)
    ]
    warehouse.replace({STAGING_TABLE: frame(spark, STAGING_TABLE, rows).repartition(6)})
    refresh_star(warehouse)
    assert len(warehouse.table(FACT_TABLE).files()) == 3


def test_csv_refresh_accounts_for_every_row_and_records_lineage(
    spark, warehouse, tmp_path
):
    export_path = write_csv_file(tmp_path / "export.csv", RAW_ROWS)
    with open(export_path, "a") as file:
        file.write("x," * 30 + "\n")
    FullRefresh(warehouse, Export.open(spark, export_path), CleaningRules(5000)).run(
        stop_after="publish"
    )
    assert_same_rows(
        count_rows_by_outcome(warehouse),
        [
            ("malformed in the file", "Surplus fields", 1),
            ("rejected by cleaning", "Negative amount", 1),
            ("refused by staging", "Text too long: moneda", 1),
            ("refused by the fact", "Null unit code", 1),
            ("loaded", None, 2),
        ],
    )

    catalog = {row[:2]: row for row in record_lineage(warehouse).collect()}
    assert set(catalog) == set(build_lineage_graph())
    assert catalog["measures", "dop_mean"].source_columns == "monto_estimado, moneda"
    assert (
        catalog[FACT_TABLE, "modality_key"].source_columns
        == "modalidad, tipo_excepcion"
    )
    amount_entry = catalog[FACT_TABLE, "estimated_amount"]
    assert (
        amount_entry.table_rows,
        amount_entry.filled_rows,
        amount_entry.source_files,
    ) == (2, 2, 1)
    assert (
        amount_entry.run_id == warehouse.run_id
        and "up to 5,000, round to cents" in amount_entry.rules
    )
    unit_code_entry = catalog[STAGING_TABLE, "codigo_unidad_compra"]
    assert (unit_code_entry.table_rows, unit_code_entry.filled_rows) == (3, 2)


def test_resuming_with_different_export_fails_reconciliation(spark, warehouse):
    FullRefresh(warehouse, frame(spark, EXPORT_TABLE, RAW_ROWS)).run(stop_after="clean")
    with pytest.raises(ReconciliationError):
        FullRefresh(warehouse, frame(spark, EXPORT_TABLE, RAW_ROWS * 2)).run()
    assert warehouse[STAGING_TABLE].isEmpty()


def test_lineage_covers_every_warehouse_column():
    columns = {
        (table, name)
        for table, schema in TABLE_SCHEMAS.items()
        for name in schema.names
    }
    assert columns <= set(build_lineage_graph())


def test_lineage_derives_run_id_from_files_when_no_run_published_the_table(
    spark, awkward_dir
):
    run_ids = set(
        collect_sorted_values(queries.lineage_catalog(spark, awkward_dir), "run_id")
    )
    assert len(run_ids) == len(TABLE_SCHEMAS)
    assert all(run_id.startswith("files-") for run_id in run_ids)
