"""Tests for the distributed operators against brute-force reference implementations."""

import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tendermill.operators import joins
from tendermill.operators.components import linked_groups
from tendermill.operators.quantiles import (
    exact_median,
    exact_quantiles,
    get_values_at_ranks,
)
from tendermill.operators.ranking import add_global_row_numbers, rank_by_frequency
from tendermill.operators.repeats import filter_duplicate_candidates
from tendermill.operators.runs import compute_state_runs
from tendermill.operators.sampling import sample_rows
from tests.comparing import assert_same_rows

QUANTILES = {"least": 0, "q1": 0.25, "median": 0.5, "p90": 0.9, "greatest": 1}


@pytest.mark.parametrize("max_rows_per_range", [10**6, 3], ids=["two scans", "refined"])
def test_exact_quantiles_match_numpy(spark, max_rows_per_range):
    rng = random.Random(1)
    groups = {
        "heavy tail": [rng.lognormvariate(10, 4) for _ in range(1000)],
        "one cell": [1e9 + rng.random() ** 9 for _ in range(1000)],
        "both signs": [
            rng.choice([-1e300, -2.5, -0.0, 0.0, 5e-324, 7, 1e300]) for _ in range(99)
        ],
        "mostly copies": [5.0] * 400 + [rng.uniform(4.9, 5.1) for _ in range(400)],
        "single": [3.0],
        None: [1.0, 2.0, 3.0, 4.0],
    }
    pairs = [
        (name, float(value)) for name, values in groups.items() for value in values
    ]
    df = spark.createDataFrame(
        [*pairs, ("single", None), ("void", None)], "key string, x double"
    )
    result_df = exact_quantiles(df, ["key"], "x", QUANTILES, max_rows_per_range)
    assert_same_rows(
        result_df,
        [
            (name, len(values), *np.quantile(values, list(QUANTILES.values())).tolist())
            for name, values in groups.items()
        ],
    )


def test_decimal_quantiles_are_exact_beyond_double_precision(spark):
    base = Decimal("9000000000000000.00")
    df = spark.createDataFrame(
        [(base + Decimal(n) / 100,) for n in range(4)], "x decimal(18,2)"
    )
    result = exact_quantiles(df, [], "x", {"q1": 0.25}, max_rows_per_range=1).first()
    assert result.q1 == base + Decimal("0.0075")


def test_median_respects_grouping_key_collation(spark):
    df = spark.createDataFrame([("a", 1), ("A", 2), ("a", 3)], "key string, x int")
    collated_df = df.withColumn("key", F.collate("key", "UTF8_LCASE"))
    assert [
        row.median
        for row in exact_median(collated_df, ["key"], "x", "median").collect()
    ] == [2]


def test_median_of_empty_input_returns_no_rows(spark):
    assert exact_median(spark.range(0), [], "id", "median").isEmpty()


def test_running_totals_include_ties_only_up_to_requested_rank(spark):
    values = sorted(random.Random(2).choices(range(1000, 1020), k=300))
    df = spark.createDataFrame(
        [(Decimal(value),) for value in values], "x decimal(18,2)"
    )
    target_ranks = F.lit([0, 1, 77, 78, 300, 301])
    result_df = get_values_at_ranks(
        df, [], "x", lambda _: target_ranks, True, max_rows_per_range=5
    )
    totals = list(accumulate(values))
    expected = {rank: (values[rank - 1], totals[rank - 1]) for rank in (1, 77, 78, 300)}
    assert {
        row.rank: (row.value, row.running_total) for row in result_df.collect()
    } == expected


def skewed(spark):
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 5 != 0 THEN id END AS key"
    lookup_df = spark.range(1000).selectExpr("nullif(id, 0) AS key", "-id AS value")
    return spark.range(7000, numPartitions=7).selectExpr(key_expr, "id"), lookup_df


@pytest.mark.parametrize("null_matches", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(unbroadcast, how, null_matches):
    df, lookup_df = skewed(unbroadcast)
    lookup = {
        key: value
        for key, value in lookup_df.collect()
        if null_matches or key is not None
    }
    reference_join = {
        "inner": lambda row: [(*row, lookup[row.key])] if row.key in lookup else [],
        "left": lambda row: [(*row, lookup.get(row.key))],
        "left_semi": lambda row: [row] if row.key in lookup else [],
        "left_anti": lambda row: [] if row.key in lookup else [row],
    }[how]
    result_df = joins.join_lookup_table(df, lookup_df, ["key"], how, null_matches)
    assert_same_rows(
        result_df, [joined for row in df.collect() for joined in reference_join(row)]
    )


def test_salted_join_spreads_hot_key_across_partitions(unbroadcast):
    joined_df = joins.join_lookup_table(*skewed(unbroadcast), ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert len({row.task for row in joined_df.collect() if row.key == 7}) > 2


def test_duplicate_filter_drops_unique_keys_unless_hash_limit_is_exceeded(spark):
    df = spark.createDataFrame(
        [(key,) for key in ("a", "b", "a", None, None, "c")], "key string"
    )
    assert_same_rows(
        filter_duplicate_candidates(df, "key"), [("a",), ("a",), (None,), (None,)]
    )
    assert_same_rows(filter_duplicate_candidates(df, "key", max_hashes=1), df)


def test_duplicate_filter_skips_shuffle_when_too_many_keys_are_duplicated(
    spark, monkeypatch
):
    monkeypatch.setattr("tendermill.operators.repeats._TRIAL_BYTES", 1000)
    monkeypatch.delattr("tendermill.operators.repeats.materialize")
    df = spark.range(10_000).selectExpr("id % 5000 AS key")
    assert filter_duplicate_candidates(df, "key", max_hashes=1000) is df


def test_global_row_numbers_are_consecutive_across_partitions(scattered):
    df = scattered.range(1000).repartition(5)
    numbered_df = add_global_row_numbers(df, [F.desc("id")]).frame
    assert len(numbered_df.inputFiles()) > 1
    assert_same_rows(
        numbered_df, [(1000 - row_number, row_number) for row_number in range(1, 1001)]
    )


def test_frequency_rank_breaks_ties_by_label_ascending_nulls_last(spark):
    counts_df = spark.createDataFrame(
        [(None, 2), ("b", 2), ("B", 2), ("z", 3)], "name string, n int"
    )
    ranked_df = rank_by_frequency(counts_df, "n", "name").orderBy("position")
    assert [row.name for row in ranked_df.collect()] == ["z", "B", "b", None]


@pytest.mark.parametrize("stickiness", [0.0, 0.9, 0.997])
def test_hot_key_state_runs_merge_across_partition_boundaries(scattered, stickiness):
    rng, state, events = random.Random(3), "a", []
    for index in range(1500):
        state = state if rng.random() < stickiness else rng.choice("abc")
        key = rng.choice(["k25", "k25", "k25", "k26", f"k{rng.randrange(50)}"])
        events.append((key, index // 200, index, state))

    expected = []
    for key, key_events in groupby(sorted(events), key=lambda event: event[0]):
        runs = [list(run) for _, run in groupby(key_events, key=lambda event: event[3])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        for index, (run, end_time) in enumerate(zip(runs, end_times), 1):
            expected.append((key, index, run[0][3], run[0][1], end_time, len(run)))

    df = scattered.createDataFrame(events, "key string, time int, id int, state string")
    assert_same_rows(compute_state_runs(df, "key", ["time", "id"], "state"), expected)


@pytest.mark.parametrize("edges", [3, 10000])
def test_connected_components_handle_long_chains_and_hot_keys(
    session_with, monkeypatch, edges
):
    spark = session_with({"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges)})
    monkeypatch.setattr("tendermill.operators.components.EDGES_PER_UNION", edges)
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    pairs = [
        (member, f"chain {n + step}")
        for n, member in enumerate(chain)
        for step in (0, 1)
    ]
    pairs += [(member, "hot") for member in range(1000, 1500)]
    pairs += [
        (rng.randrange(2000, 2300), f"link {rng.randrange(300)}") for _ in range(350)
    ]

    components = {member: frozenset([member]) for member, _ in pairs}
    for _, linked_pairs in groupby(
        sorted(pairs, key=lambda pair: pair[1]), key=lambda pair: pair[1]
    ):
        merged = frozenset().union(*(components[member] for member, _ in linked_pairs))
        components |= dict.fromkeys(merged, merged)

    null_pairs = [(5000, None), (5001, None), (None, "hot"), (None, "chain 0")]
    df = spark.createDataFrame(pairs + null_pairs, "member int, link string")
    result_df = (
        linked_groups(df, "member", "link")
        .groupBy("group")
        .agg(F.collect_list("member"))
    )
    assert {label: sorted(members) for label, members in result_df.collect()} == {
        min(component): sorted(component)
        for component in components.values()
        if len(component) > 1
    }


def population(spark):
    rows = (
        [("hot", None)] * 2000
        + [(None, "hot")] * 1000
        + [("cold", str(n)) for n in range(3000)]
    )
    return Counter(rows), spark.createDataFrame(rows, "kind string, detail string")


def test_sample_includes_duplicate_rows_proportionally(spark):
    population_counts, df = population(spark)
    sample_counts = Counter(map(tuple, sample_rows(df, 900, seed=1).collect()))
    assert sample_counts.total() == 900 and sample_counts <= population_counts
    assert sample_counts["hot", None] == pytest.approx(300, abs=50)
    assert sample_counts[None, "hot"] == pytest.approx(150, abs=40)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    _, df = population(spark)
    baseline = sample_rows(df, 50, seed=1).collect()
    assert_same_rows(sample_rows(df.repartition(3), 50, seed=1), baseline)
    assert Counter(sample_rows(df, 50, seed=2).collect()) != Counter(baseline)


def test_sample_returns_all_rows_when_size_exceeds_row_count(spark):
    population_counts, df = population(spark)
    assert (
        Counter(map(tuple, sample_rows(df, 10_000, seed=1).collect()))
        == population_counts
    )
