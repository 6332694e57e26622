"""Test that merges and backfills reconcile, are idempotent, and lose no data when interrupted."""

import pytest

from tendermill.errors import DataQualityError, MissingColumnsError
from tendermill.operators.star import StarSchema
from tendermill.plans import incremental, maintenance, queries
from tendermill.plans.incremental import UPDATE_QUARANTINE_TABLE, MergeReport
from tendermill.plans.refresh_star import (
    FACT_QUARANTINE_TABLE,
    StarRefreshReport,
    refresh_star,
)
from tendermill.schema import (
    FACT_TABLE,
    MODALITY_TABLE,
    STAGING_TABLE,
    STATUS_TABLE,
    UNIT_TABLE,
)
from tendermill.sources.dataset import CHANGE_FEED_TABLE
from tendermill.sources.files import Location
from tendermill.sources.warehouse import Warehouse
from tests.comparing import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.rows import (
    collect_sorted_values,
    fact_row,
    overwrite_tables,
    frame,
    staging_row,
    update_row,
)
from tests.stopping import stopped_after

DIMENSIONS = {
    UNIT_TABLE: [(1, 7, "Hospital Norte")],
    MODALITY_TABLE: [(4, "Subasta", "Ninguna"), (2, "Subasta", "Ninguna")],
    STATUS_TABLE: [(1, "Abierto")],
}


def make_staging_rows(*codes: str | None) -> list[dict]:
    return [staging_row(codigo_proceso=code) for code in codes]


def test_latest_valid_update_replaces_all_rows_for_process_code(spark, warehouse):
    overwrite_tables(warehouse, {STAGING_TABLE: make_staging_rows("A", "A", "B", None)})
    invalid_update = update_row(4, day=9, codigo_proceso="A", monto_estimado="-1")
    feed_df = frame(
        spark,
        CHANGE_FEED_TABLE,
        [
            update_row(1, day=5, codigo_proceso="A"),
            update_row(2, day=5, codigo_proceso="A"),
            update_row(3, day=2, codigo_proceso="A"),
            update_row(5, codigo_proceso="C"),
            update_row(6, codigo_proceso="N/A"),
            invalid_update,
            invalid_update,
        ],
    )
    expected = [("A", 2), ("B", None), ("C", 5), (None, None)]
    assert incremental.upsert_staging(warehouse, feed_df) == MergeReport(
        4, 2, 2, 4, 1, 1, 2
    )
    assert_same_rows(
        warehouse[STAGING_TABLE].select("codigo_proceso", "update_id"), expected
    )
    reasons = collect_sorted_values(
        warehouse[UPDATE_QUARANTINE_TABLE], "refusal_reason"
    )
    assert reasons == ["Negative amount", "Null process code"]

    assert incremental.upsert_staging(warehouse, feed_df).inserted_codes == 0
    assert_same_rows(
        warehouse[STAGING_TABLE].select("codigo_proceso", "update_id"), expected
    )


def test_upsert_rejects_change_feed_with_missing_columns(spark, warehouse):
    with pytest.raises(MissingColumnsError, match="columns: changed_at"):
        incremental.upsert_staging(
            warehouse, frame(spark, CHANGE_FEED_TABLE, []).drop("changed_at")
        )


def test_dimension_upsert_preserves_surrogate_keys_and_is_idempotent(warehouse):
    rows = [
        staging_row(unidad_compra="Clínica"),
        staging_row(codigo_unidad_compra=3, modalidad=""),
    ]
    overwrite_tables(warehouse, DIMENSIONS | {STAGING_TABLE: rows})
    incremental.upsert_dimensions(warehouse)
    assert_same_rows(
        warehouse[UNIT_TABLE], [(1, 7, "Clínica"), (2, 3, "Hospital Norte")]
    )
    assert collect_sorted_values(warehouse[MODALITY_TABLE], "modality_key") == [2, 4, 5]
    assert set(
        collect_sorted_values(incremental.upsert_dimensions(warehouse), "action")
    ) == {"unchanged"}


def test_new_dimension_member_does_not_reuse_orphaned_foreign_key(warehouse):
    orphaned_facts = [fact_row(1, status_key=2), fact_row(2, status_key=2**63 - 1)]
    overwrite_tables(
        warehouse,
        DIMENSIONS
        | {
            FACT_TABLE: orphaned_facts,
            STAGING_TABLE: [staging_row(estado_proceso="Nuevo")],
        },
    )
    incremental.upsert_dimensions(warehouse)
    assert_same_rows(warehouse[STATUS_TABLE], [(1, "Abierto"), (3, "Nuevo")])


def test_duplicate_natural_key_aborts_dimension_upsert(warehouse):
    overwrite_tables(
        warehouse,
        {
            STAGING_TABLE: make_staging_rows("A"),
            STATUS_TABLE: [(1, "Abierto"), (2, "Abierto")],
        },
    )
    with pytest.raises(DataQualityError, match="status_name unique"):
        incremental.upsert_dimensions(warehouse)
    assert warehouse[UNIT_TABLE].isEmpty()


def test_fact_merge_preserves_existing_ids_and_assigns_higher_ids_to_new_rows(
    spark, awkward_dir
):
    merged_df = queries.merge_fact_from_staging(spark, awkward_dir)
    expected_sql = "FROM $merged_facts_without_new_ids"
    assert_matches_sql(merged_df.drop("fact_id"), awkward_dir, expected_sql)
    ((max_existing_id,),) = fetch_sql_rows(
        awkward_dir, "SELECT max(fact_id) FROM fact_procurement"
    )
    ids = merged_df.select("fact_id", "kept_fact_id").collect()
    assert len({fact_id for fact_id, _ in ids}) == len(ids)
    assert all(
        new_id > max_existing_id if old_id is None else new_id == old_id
        for new_id, old_id in ids
    )


def test_merge_interrupted_before_publish_loses_no_data(warehouse, monkeypatch):
    unmapped_row = staging_row(codigo_proceso="P2", estado_proceso="Nuevo")
    facts = [fact_row(1), fact_row(2)]
    overwrite_tables(
        warehouse,
        DIMENSIONS
        | {
            FACT_TABLE: facts,
            STAGING_TABLE: [*make_staging_rows("P1", "P1", "P3"), unmapped_row],
        },
    )

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Warehouse, "publish", raise_interrupt)
        incremental.merge_fact(warehouse)
    assert collect_sorted_values(warehouse[FACT_TABLE], "fact_id") == [1, 2]

    assert incremental.merge_fact(warehouse) == MergeReport(2, 1, 3, 4, 1, 1, 1)
    assert collect_sorted_values(warehouse[FACT_TABLE], "process_code") == [
        "P1",
        "P1",
        "P2",
        "P3",
    ]
    assert collect_sorted_values(warehouse[FACT_TABLE], "modality_key") == [1, 2, 2, 2]
    assert collect_sorted_values(
        warehouse[FACT_QUARANTINE_TABLE], "refusal_reason"
    ) == ["Unmapped status"]


def test_merge_rewrites_only_partitions_with_replaced_rows(warehouse):
    years = [2025, 2025, 2023, None, None]
    facts = [fact_row(fact_id, pub_year=year) for fact_id, year in enumerate(years, 1)]
    overwrite_tables(
        warehouse,
        DIMENSIONS
        | {FACT_TABLE: facts, STAGING_TABLE: make_staging_rows("P1", "P4", "P9")},
    )
    # Force one file per year partition, regardless of write parallelism.
    warehouse.replace({FACT_TABLE: warehouse[FACT_TABLE].coalesce(1)})
    files_before = set(warehouse[FACT_TABLE].inputFiles())
    assert incremental.merge_fact(warehouse) == MergeReport(5, 2, 3, 6, 1, 2, 0)
    reused_files = files_before.intersection(warehouse[FACT_TABLE].inputFiles())
    assert reused_files and reused_files == {
        path for path in files_before if "pub_year=2023" in path
    }
    assert collect_sorted_values(warehouse[FACT_TABLE], "process_code") == [
        "P1",
        "P2",
        "P3",
        "P4",
        "P5",
        "P9",
    ]


def test_interrupted_daily_load_recovers_on_rerun_and_is_idempotent(spark, warehouse):
    overwrite_tables(
        warehouse,
        DIMENSIONS
        | {
            FACT_TABLE: [fact_row(1), fact_row(2)],
            STAGING_TABLE: make_staging_rows("P1", "P8"),
        },
    )
    feed_df = frame(
        spark,
        CHANGE_FEED_TABLE,
        [
            update_row(1, codigo_proceso="P1", estado_proceso="Cerrado"),
            update_row(2, codigo_proceso="P3", unidad_compra="Clínica"),
        ],
    )
    with stopped_after(3):
        incremental.apply_changes(warehouse, feed_df)
    for _ in range(2):
        incremental.apply_changes(warehouse, feed_df)
        fact_df = (
            StarSchema(warehouse)
            .facts_with("status_name")
            .select("process_code", "status_name")
        )
        assert_same_rows(
            fact_df, [("P1", "Cerrado"), ("P2", "Abierto"), ("P3", "Abierto")]
        )
    assert collect_sorted_values(warehouse[STAGING_TABLE], "codigo_proceso") == [
        "P1",
        "P3",
        "P8",
    ]
    assert_same_rows(warehouse[UNIT_TABLE], DIMENSIONS[UNIT_TABLE])


def test_late_arriving_update_does_not_overwrite_newer_update(spark, warehouse):
    latest_without_unit = update_row(
        1, day=20, estado_proceso="Anulado", codigo_unidad_compra=""
    )
    latest_with_unit = update_row(2, day=9, estado_proceso="Cerrado")
    for update in (latest_without_unit, latest_with_unit, update_row(3, day=1)):
        incremental.apply_changes(warehouse, frame(spark, CHANGE_FEED_TABLE, [update]))
    assert collect_sorted_values(warehouse[STAGING_TABLE], "estado_proceso") == [
        "Anulado"
    ]
    assert collect_sorted_values(StarSchema(warehouse).flattened(), "status_name") == [
        "Cerrado"
    ]
    assert collect_sorted_values(
        warehouse[FACT_QUARANTINE_TABLE], "refusal_reason"
    ) == ["Null unit code"]


def test_single_code_upsert_rewrites_one_staging_file(spark, warehouse):
    staging_df = frame(spark, STAGING_TABLE, make_staging_rows(*"ABCDEFGH"))
    warehouse.replace({STAGING_TABLE: staging_df.coalesce(1).repartition(4)})
    files_before = set(warehouse[STAGING_TABLE].inputFiles())
    incremental.upsert_staging(
        warehouse, frame(spark, CHANGE_FEED_TABLE, [update_row(1, codigo_proceso="C")])
    )
    assert (
        len(files_before),
        len(files_before & set(warehouse[STAGING_TABLE].inputFiles())),
    ) == (4, 3)
    assert collect_sorted_values(warehouse[STAGING_TABLE], "codigo_proceso") == list(
        "ABCDEFGH"
    )


def test_restore_grain_deduplicates_to_latest_fact_and_is_idempotent(warehouse):
    duplicates = [
        fact_row(fact_id, process_code="A", pub_year=2020 + fact_id)
        for fact_id in (1, 2, 3)
    ]
    overwrite_tables(warehouse, {FACT_TABLE: [*duplicates, fact_row(4)]})
    assert maintenance.restore_grain(warehouse) == MergeReport(4, 3, 1, 2, 0, 1, 0)
    files = set(warehouse[FACT_TABLE].inputFiles())
    assert maintenance.restore_grain(warehouse) == MergeReport(2, 0, 0, 2, 0, 0, 0)
    assert collect_sorted_values(warehouse[FACT_TABLE], "fact_id") == [3, 4]
    assert set(warehouse[FACT_TABLE].inputFiles()) == files


def test_compaction_preserves_rows_and_returns_superseded_paths(warehouse):
    overwrite_tables(
        warehouse,
        DIMENSIONS
        | {FACT_TABLE: [fact_row(1)], STAGING_TABLE: make_staging_rows("A", "B")},
    )
    incremental.merge_fact(warehouse)
    rows = warehouse[FACT_TABLE].collect()
    files = warehouse.table(FACT_TABLE).files()
    (superseded_path,) = maintenance.compact(
        Warehouse(warehouse.spark, warehouse.location), FACT_TABLE
    )
    assert (
        len(files) == 2
        and Location(warehouse.spark, superseded_path).data_files() == files
    )
    assert len(warehouse[FACT_TABLE].inputFiles()) == 1
    assert_same_rows(warehouse[FACT_TABLE], rows)


def test_reload_year_does_not_rewrite_other_partitions(warehouse):
    facts = [fact_row(1), fact_row(50, pub_year=2023), fact_row(3, pub_year=None)]
    overwrite_tables(
        warehouse,
        DIMENSIONS
        | {FACT_TABLE: facts, STAGING_TABLE: make_staging_rows("A", "B", None)},
    )

    def list_other_partition_files() -> set[str]:
        return {
            path
            for path in warehouse[FACT_TABLE].inputFiles()
            if "pub_year=2025" not in path
        }

    files_before = list_other_partition_files()
    for _ in range(2):
        assert incremental.reload_year(warehouse, 2025) == StarRefreshReport(2, 1)
    assert list_other_partition_files() == files_before
    assert collect_sorted_values(warehouse[FACT_TABLE], "process_code") == [
        "A",
        "B",
        "P3",
        "P50",
    ]
    assert len(set(collect_sorted_values(warehouse[FACT_TABLE], "fact_id"))) == 4


def test_reload_year_clears_partition_missing_from_staging(warehouse):
    overwrite_tables(
        warehouse, DIMENSIONS | {FACT_TABLE: [fact_row(1), fact_row(2, pub_year=2023)]}
    )
    incremental.reload_year(warehouse, 2023)
    assert collect_sorted_values(warehouse[FACT_TABLE], "fact_id") == [1]
