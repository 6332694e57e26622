"""Tests that streaming results are unaffected by interruptions, restarts and batch boundaries."""

import os
import re
import time
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tendermill.equivalent_sql import equivalent_sql
from tendermill.errors import TendermillError
from tendermill.schema import FACT_TABLE, UNIT_TABLE
from tendermill.sources.dataset import CHANGE_FEED_TABLE, Dataset
from tendermill.sources.warehouse import Warehouse
from tendermill.streaming.clean_updates import UpdateCleaningJob
from tendermill.streaming.job import StreamJob
from tendermill.streaming.live_star import StarUpsertJob
from tendermill.streaming.monitors import (
    DailyActivityJob,
    DeliveryQuality,
    UnmappedMembers,
)
from tendermill.streaming.status_totals import StatusTotals
from tests.comparing import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.rows import (
    make_arrow_table,
    collect_sorted_values,
    fact_row,
    overwrite_tables,
    raw_row,
    update_row,
)
from tests.stopping import stopped_after

JOBS = {
    "stream_clean_updates": UpdateCleaningJob,
    "stream_upsert_star": StarUpsertJob,
    "stream_daily_activity": DailyActivityJob,
    "stream_delivery_quality": DeliveryQuality,
    "stream_status_totals": StatusTotals,
    "stream_unmapped_members": UnmappedMembers,
}


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_feed_file(inbox: Path, *updates: dict, days_old: int = 0) -> str:
    file_index = len(list(inbox.iterdir()))
    temp_file = inbox / "_arriving"
    pq.write_table(make_arrow_table(CHANGE_FEED_TABLE, list(updates)), temp_file)
    os.utime(temp_file, (time.time() - days_old * 86_400,) * 2)
    temp_file.rename(inbox / f"{file_index}.parquet")
    return str(inbox)


def remove_last_commit(job: StreamJob) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = Path(job.checkpoint) / "commits"
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_exactly_once_results_with_mid_batch_restart_and_late_file(
    spark, awkward_dir, tmp_path, inbox, name
):
    feed = pq.read_table(f"{awkward_dir}/{CHANGE_FEED_TABLE}.parquet").to_pylist()

    def create_job() -> StreamJob:
        origin = Dataset(spark, awkward_dir) if JOBS[name] is UnmappedMembers else None
        return JOBS[name](Warehouse(spark, str(tmp_path / "warehouse"), origin=origin))

    write_feed_file(inbox, *feed[:200])
    create_job().catch_up(write_feed_file(inbox, *feed[200:500]), files_per_batch=1)
    remove_last_commit(create_job())
    result_df = create_job().catch_up(write_feed_file(inbox, *feed[500:], days_old=30))

    expected_sql = equivalent_sql()[name]
    columns = connect_duckdb(awkward_dir).sql(expected_sql).columns
    assert_matches_sql(result_df.select(*columns), awkward_dir, expected_sql)


def test_rejected_updates_are_quarantined_without_duplicates(warehouse, inbox):
    invalid_update = update_row(2, monto_estimado="1,000")
    write_feed_file(inbox, update_row(1), invalid_update, invalid_update)
    job = UpdateCleaningJob(warehouse)
    assert collect_sorted_values(
        job.catch_up(write_feed_file(inbox, invalid_update), files_per_batch=1),
        "update_id",
    ) == [1]
    rejected_df = job.rejected().select("update_id", "written_amount", "removal_reason")
    assert_same_rows(rejected_df, [(2, "1,000", "Null amount")])


def test_star_upsert_preserves_surrogate_keys_and_ignores_stale_updates(
    warehouse, inbox
):
    job = StarUpsertJob(warehouse)
    invalid_update = update_row(9, codigo_unidad_compra="s/c")
    job.catch_up(
        write_feed_file(
            inbox, update_row(1, day=5, unidad_compra="Zona"), invalid_update
        )
    )
    assert_same_rows(warehouse[UNIT_TABLE], [(1, 7, "Zona")])

    stale_update = update_row(
        2, day=1, unidad_compra="Alcaldía", estado_proceso="Anterior"
    )
    new_process = update_row(3, codigo_proceso="B", codigo_unidad_compra="1")
    facts_df = job.catch_up(
        write_feed_file(inbox, stale_update, new_process, invalid_update)
    )
    assert_same_rows(warehouse[UNIT_TABLE], [(1, 7, "Zona"), (2, 1, "Hospital Norte")])
    assert_same_rows(
        facts_df.select("update_id", "status_name"), [(1, "Abierto"), (3, "Abierto")]
    )
    assert collect_sorted_values(warehouse[FACT_TABLE], "fact_id") == [1, 3]
    assert collect_sorted_values(job.unusable_updates(), "refusal_reason") == [
        "Null unit code"
    ]


def test_star_upsert_rejects_fact_table_populated_by_another_writer(warehouse, inbox):
    overwrite_tables(warehouse, {FACT_TABLE: [fact_row(1)]})
    with pytest.raises(TendermillError, match="already holds facts"):
        StarUpsertJob(warehouse).catch_up(str(inbox))


def test_status_totals_recover_from_interrupted_publish(warehouse, inbox):
    StatusTotals(warehouse).catch_up(write_feed_file(inbox, update_row(1)))
    write_feed_file(
        inbox, update_row(2, day=2, estado_proceso="Cerrado", monto_estimado="9")
    )
    with stopped_after(1):
        StatusTotals(warehouse).catch_up(str(inbox))

    write_feed_file(
        inbox, update_row(3, day=3, estado_proceso="Anulado", monto_estimado="4")
    )
    totals_df = StatusTotals(warehouse).catch_up(str(inbox))
    assert_same_rows(totals_df, [("Anulado", "DOP", 1, Decimal("4.00"))])


def test_status_totals_update_each_batch_without_python_udfs(warehouse, inbox, capsys):
    job = StatusTotals(warehouse)
    other_process = {"codigo_proceso": "B", "moneda": " "}
    write_feed_file(
        inbox, update_row(1, day=5), update_row(9, changed_at=None, **other_process)
    )
    query = job.start(str(inbox), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        amount = Decimal("250.50")
        assert_same_rows(
            job.result(),
            [
                ("Abierto", "DOP", 1, amount),
                ("Abierto", None, 1, amount),
            ],
        )

        closing_update = update_row(
            2, day=5, estado_proceso="Cerrado", monto_estimado="0.005"
        )
        late_update = update_row(3, day=1, estado_proceso="Anulado")
        write_feed_file(
            inbox,
            closing_update,
            closing_update,
            late_update,
            update_row(4, estado_proceso="", **other_process),
        )
        query.processAllAvailable()
        assert_same_rows(
            job.result(),
            [
                ("Cerrado", "DOP", 1, Decimal("0.01")),
                ("Desconocido", None, 1, amount),
            ],
        )
        query.explain()
    finally:
        query.stop()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and not re.search(
        "InPandas|InArrow|EvalPython", plan
    )


@pytest.mark.parametrize(
    ("job", "table", "figure"),
    [
        (DailyActivityJob, DailyActivityJob.name, "updates"),
        (StarUpsertJob, FACT_TABLE, "fact_id"),
    ],
)
def test_running_job_updates_output_table_after_each_batch(
    warehouse, inbox, job, table, figure
):
    query = job(warehouse).start(str(inbox), interval="100 milliseconds")
    try:
        for count in (1, 2):
            write_feed_file(inbox, update_row(count))
            query.processAllAvailable()
            assert collect_sorted_values(warehouse[table], figure) == [count]
    finally:
        query.stop()
