"""Tests for atomic table replacement and session-configured scratch storage."""

from contextlib import ExitStack
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tendermill.errors import TendermillError, WarehouseNotReadyError
from tendermill.plans.maintenance import compact
from tendermill.session import defaults, run_concurrently
from tendermill.sources import switching
from tendermill.sources.dataset import Dataset
from tendermill.sources.files import Location
from tendermill.sources.scratch import (
    get_fallback_folder,
    materialize,
    short_lived_scratch,
)
from tendermill.sources.tables import ExternalParquet, Table
from tendermill.sources.warehouse import Batch, Warehouse
from tests.comparing import assert_same_rows
from tests.rows import collect_sorted_values
from tests.stopping import stopped_after


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "a [table]"))


def test_table_does_not_exist_until_published(spark, table):
    draft = table.draft(spark.range(3))
    assert not table.exists()
    with pytest.raises(WarehouseNotReadyError):
        table.read()
    table.publish(draft, run_id="first")
    assert collect_sorted_values(table.read(), "id") == [0, 1, 2]
    assert (draft.rows, table.description()["run_id"]) == (3, "first")


def test_failed_write_preserves_existing_rows(spark, table):
    table.replace(spark.range(2))
    failing_df = spark.range(100).where(F.assert_true(F.col("id") < 90).isNull())
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert collect_sorted_values(table.read(), "id") == [0, 1]


def test_replace_can_read_from_target_table(spark, table):
    table.replace(spark.range(3))
    table.replace(table.read().selectExpr("id * 2 AS id"))
    assert collect_sorted_values(table.read(), "id") == [0, 2, 4]


def append(table: Table, df) -> None:
    table.publish(table.appended(table.draft(df)))


def test_external_parquet_readers_see_only_current_rows(spark, tmp_path):
    path = str(tmp_path / "numbers")
    for row_count in (5, 2):
        Table(spark, path).replace(spark.range(row_count))
    append(Table(spark, path), spark.range(7, 8))
    Table(spark, path).draft(spark.range(100))
    assert collect_sorted_values(spark.read.parquet(path), "id") == [0, 1, 7]
    assert sorted(pq.read_table(path)["id"].to_pylist()) == [0, 1, 7]


def test_concurrent_appends_succeed_and_stale_rewrite_is_rejected(spark, table):
    table.replace(spark.range(1))
    stale_draft = table.appended(table.draft(spark.range(1, 2)))
    append(Table(spark, table.path), spark.range(2, 3))
    table.publish(stale_draft)
    assert collect_sorted_values(table.read(), "id") == [0, 1, 2]

    stale_draft = table.rewritten(table.files(), lambda df: df.where("id > 0"))
    Table(spark, table.path).replace(spark.range(5, 6))
    with pytest.raises(TendermillError, match="Another job has changed"):
        table.publish(stale_draft)
    assert collect_sorted_values(table.read(), "id") == [5]


def test_republishing_draft_does_not_lose_data(spark, table):
    draft = table.draft(spark.range(2))
    for _ in range(2):
        table.publish(draft)
    append(table, spark.range(2, 3))
    with pytest.raises(TendermillError, match="Another job has changed"):
        table.publish(draft)
    assert collect_sorted_values(table.read(), "id") == [0, 1, 2]


def test_published_batch_is_still_tracked_after_compaction(spark, warehouse):
    warehouse.publish(warehouse.draft({"log": spark.range(1)}), batch=Batch("feed", 1))
    compact(warehouse, "log")
    batches = Batch("feed", 1), Batch("feed", 2), Batch("other", 1)
    assert [warehouse.holds("log", batch) for batch in batches] == [True, False, False]


def test_working_copy_origin_is_never_modified(spark, tmp_path):
    origin = ExternalParquet(spark, str(tmp_path / "origin"))
    spark.range(2).write.parquet(origin.path)
    working_copy = Table(spark, str(tmp_path / "copy"), origin=origin)
    append(working_copy, spark.range(5, 6))
    assert collect_sorted_values(working_copy.read(), "id") == [0, 1, 5]
    assert spark.read.parquet(origin.path).count() == 2
    with pytest.raises(FileExistsError):
        Table(spark, origin.path).replace(spark.range(1))


def test_cleanup_deletes_only_files_written_by_current_run(spark, tmp_path):
    Table(spark, str(tmp_path / "numbers")).replace(spark.range(70, 71))
    current_run_table = Table(spark, str(tmp_path / "numbers"))
    for _ in range(3):
        current_run_table.replace(spark.range(1))
    (previous_run_dir,) = current_run_table.unused_folders()
    assert collect_sorted_values(spark.read.parquet(previous_run_dir), "id") == [70]


def test_appends_leave_no_unused_folders(spark, table):
    for row_id in range(3):
        append(table, spark.range(row_id, row_id + 1))
    assert collect_sorted_values(table.read(), "id") == [0, 1, 2]
    assert table.unused_folders() == []


@pytest.mark.parametrize("moves", [0, 1, 3, 4, 6, 7])
def test_interrupted_publish_never_mixes_versions_and_recovers_on_reopen(
    spark, warehouse, monkeypatch, moves
):
    def build_tables(version: int) -> dict:
        return {
            name: spark.range(version, version + 1, numPartitions=1)
            for name in ("one", "two")
        }

    warehouse.replace(build_tables(1))
    with stopped_after(moves):
        warehouse.replace(build_tables(2))
    files = Path(warehouse.location).glob("*/part-*")
    assert len({pq.read_table(file)["id"][0].as_py() for file in files}) <= 1

    monkeypatch.setattr(switching, "PATIENCE_SECONDS", 0)
    with pytest.raises(WarehouseNotReadyError, match="stopped while switching"):
        Dataset(spark, warehouse.location)["one"].count()
    reopened = Warehouse(spark, warehouse.location)
    assert [collect_sorted_values(reopened[name], "id") for name in ("one", "two")] == [
        [2],
        [2],
    ]


@pytest.mark.parametrize("kept_below", [0, 4, 6])
def test_single_write_splits_accepted_and_rejected_rows(spark, tmp_path, kept_below):
    table = Table(spark, str(tmp_path / "a [table]"), partition_column="half")
    rejected_expr = f"if(id < {kept_below}, NULL, struct(id, half)) AS aside"
    df = spark.range(6).selectExpr(
        "id", "nullif(int(id / 3), 0) AS half", rejected_expr
    )
    draft, rejected_df = table.draft_apart(df, "aside")
    expected = [(row_id, row_id // 3 or None) for row_id in range(6)]
    assert draft.rows == kept_below
    assert_same_rows(table.preview(draft), expected[:kept_below])
    assert_same_rows(rejected_df, expected[kept_below:])


def test_marker_file_is_never_overwritten(spark, tmp_path):
    marker = Location(spark, str(tmp_path / "marker.json"))
    marker.create_json({"writer": "first"})
    with pytest.raises(FileExistsError):
        marker.create_json({"writer": "second"})
    assert marker.read_json() == {"writer": "first"}


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized = materialize(spark.range(4), greatest=F.max("id"))
    assert materialized.metrics == {"rows": 4, "greatest": 3}
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    output_path = Path(materialized.frame.inputFiles()[0].removeprefix("file:"))
    assert output_path.is_relative_to(checkpoint_dir.removeprefix("file:"))


def test_scratch_never_falls_back_to_local_disk_on_cluster():
    assert (
        get_fallback_folder("yarn", "hdfs://lake/warehouse")
        == "hdfs://lake/warehouse/_scratch"
    )
    with pytest.raises(TendermillError, match="spark.checkpoint.dir"):
        get_fallback_folder("yarn", "file:/home/etl/spark-warehouse")


def test_short_lived_scratch_is_cleaned_up_across_threads(spark):
    def write_scratch_file() -> Path:
        return Path(
            materialize(spark.range(1)).frame.inputFiles()[0].removeprefix("file:")
        )

    retained_path = write_scratch_file()
    with short_lived_scratch():
        temp_paths = [
            write_scratch_file(),
            run_concurrently(spark, {"other": write_scratch_file})["other"],
        ]
        assert all(path.exists() for path in temp_paths)
    assert retained_path.exists() and not any(path.exists() for path in temp_paths)


def test_defaults_preserve_user_config_and_are_unset_on_exit(session_with):
    session = session_with({"chosen": "by the user"})
    with defaults(session, {"chosen": "default", "open": "default"}):
        assert [session.conf.get(key) for key in ("chosen", "open")] == [
            "by the user",
            "default",
        ]
    assert [session.conf.get(key, None) for key in ("chosen", "open")] == [
        "by the user",
        None,
    ]


def test_default_stays_set_until_last_overlapping_context_exits(session_with):
    session = session_with({})
    with ExitStack() as first_stack, ExitStack() as second_stack:
        for stack in (first_stack, second_stack):
            stack.enter_context(defaults(session, {"open": "default"}))
        first_stack.close()
        assert session.conf.get("open") == "default"
    assert session.conf.get("open", None) is None
