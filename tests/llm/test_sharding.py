"""Tests for weighted rendezvous sharding and minimal data movement when resharding."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tendermill.llm import queries
from tendermill.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


def test_shard_sizes_match_weights_and_resharding_moves_minimal_records(spark):
    layouts = [[1, 2, 1], [1, 2, 1, 4], [1, 0, 1]]
    shards_df = spark.range(20_000).select(
        *(rendezvous_shard(F.col("id"), w) for w in layouts)
    )
    rows = shards_df.collect()
    for layout_index, weights in enumerate(layouts):
        counts = Counter(row[layout_index] for row in rows)
        fractions = [counts[shard] / len(rows) for shard in range(len(weights))]
        assert fractions == pytest.approx(
            [weight / sum(weights) for weight in weights], abs=0.015
        )
    assert all(
        after_add in (original, 3) and (original in (1, after_remove))
        for original, after_add, after_remove in rows
    )


def test_slots_are_contiguous_with_hot_key_and_edge_case_rows(scattered):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 10),
        *[(7, "hot")] * 100,
        (None, "x" * 10**6),
        (None, None),
    ]
    sharded_rows = assign_shards(
        documents(scattered, rows), "doc_id", [1, 1, 0, 1]
    ).collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    shard_sizes = Counter(row.shard for row in sharded_rows)
    expected_slots = [
        (shard, slot) for shard in (0, 1, 3) for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in sharded_rows) == expected_slots
    assert len({(row.doc_id, row.shard) for row in sharded_rows}) == len(dict(rows))


def test_writes_records_to_assigned_shards(spark, tmp_path):
    write_shards(spark.range(50), "id", [1, 1], str(tmp_path / "shards"))
    expected_df = spark.range(50).withColumn(
        "shard", rendezvous_shard(F.col("id"), [1, 1])
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "shards")), expected_df)


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert assign_shards(documents(spark, []), "doc_id", [1]).collect() == []
    for weights in ([], [0], [1, -1], [float("nan")]):
        with pytest.raises(ValueError):
            rendezvous_shard(F.col("id"), weights)


def test_adding_shard_moves_documents_only_to_new_shard(spark, sample_dir):
    rows = queries.document_shards(spark, sample_dir).collect()
    assert {row.shard for row in rows} == set(range(8))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}
