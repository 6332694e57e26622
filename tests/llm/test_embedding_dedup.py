"""Check that the embedding range join exactly matches a brute-force pairwise comparison."""

import math
from itertools import permutations

import numpy as np
import pytest

from tendermill.llm import queries
from tendermill.llm.embedding_dedup import assign_cells, embedding_groups
from tendermill.llm.equivalent_sql import equivalent_sql
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import find_connected_components, add_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(rows: list[tuple], min_cosine: float) -> list[tuple]:
    def normalize(vec_id, vector, label):
        if None in (vec_id, vector, label) or None in vector or not any(vector):
            return None
        return (
            np.array(vector) / math.hypot(*vector)
            if all(map(math.isfinite, vector))
            else None
        )

    unit_vectors = {
        n: unit_vector
        for n, row in enumerate(rows)
        if (unit_vector := normalize(*row)) is not None
    }
    edges = [
        (a, b)
        for a, b in permutations(unit_vectors, 2)
        if (rows[a][2], len(unit_vectors[a])) == (rows[b][2], len(unit_vectors[b]))
        and unit_vectors[a] @ unit_vectors[b] >= min_cosine
    ]
    ids = [row[0] for row in rows]
    component_ids = find_connected_components(ids, ((ids[a], ids[b]) for a, b in edges))
    degrees = np.bincount([a for a, _ in edges], minlength=len(rows)).tolist()
    return [
        (vec_id, degree, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, degree in zip(ids, degrees)
    ]


def test_matches_brute_force_across_cells_tiles_and_edge_cases(spark):
    rng = np.random.default_rng(1)
    dispersed = [
        (vector, n % 2) for n, vector in enumerate(rng.normal(size=(300, 3)).tolist())
    ]
    clustered = [
        (vector, 0) for vector in rng.normal([1, 1, 1], 0.02, (80, 3)).tolist()
    ]
    duplicates = [([0.0, 2.0, 1.0], 1)] * 150 + [
        ([-0.0, 2e300, 1e300], 1),
        ([0.0, 2e-300, 1e-300], 1),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [math.inf] * 3,
    ]
    edge_cases = [(vector, 0) for vector in [*invalid_vectors, [1.0, 1.0]] * 2] + [
        ([1.0, 1.0, 1.0], None)
    ] * 2
    rows = [
        (n * 7 % 1000, *row)
        for n, row in enumerate(dispersed + clustered + duplicates + edge_cases)
    ]
    rows += [rows[3], (None, [1.0, 1.0, 1.0], 0), (rows[5][0], [1.0, 1.0, 1.01], 0)]

    vectors_df = add_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    result_df = embedding_groups(vectors_df, label_column="label", cell_size=16)
    assert_same_rows(result_df, brute_force_dedup(rows, 0.98))


@pytest.mark.parametrize("dimensions", [2, 5, 32])
def test_every_similar_pair_shares_a_cell(dimensions):
    rng = np.random.default_rng(dimensions)
    unit_vectors = np.repeat(rng.normal(size=(100, dimensions)), 4, axis=0)
    unit_vectors += rng.normal(0, 0.13, unit_vectors.shape)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    primary_cells, replica_mask = assign_cells(
        unit_vectors, unit_vectors[[*range(0, 400, 20), 0]], radius=0.2
    )
    left, right = np.nonzero(
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (primary_cells[:, None] != primary_cells)
    )
    assert (
        len(left)
        and (
            replica_mask[left, primary_cells[right]]
            | replica_mask[right, primary_cells[left]]
        ).all()
    )
    assert replica_mask.mean() < 0.3


def test_pair_matched_in_both_cells_is_counted_once(spark):
    # Every vector is a pivot here, so each similar pair appears in two cells.
    rows = [(n, [math.cos(n / 12), math.sin(n / 12)], 0) for n in range(20)]
    result_df = embedding_groups(spark.createDataFrame(rows, SCHEMA))
    assert_same_rows(result_df, brute_force_dedup(rows, 0.98))


def test_high_dimensional_vectors_are_replicated_to_few_cells():
    unit_vectors = np.random.default_rng(0).normal(size=(3000, 64))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    assert (
        assign_cells(unit_vectors[:1000], unit_vectors[1000:], radius=0.2)[1].mean()
        < 0.025
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_query_matches_equivalent_sql(spark, sample_dir):
    result_df = queries.embedding_duplicates(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, equivalent_sql("embedding_duplicates"))
