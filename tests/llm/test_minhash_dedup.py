"""Check signatures against the published SuperMinHash algorithm and groups against brute force."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tendermill.llm import minhash_dedup, queries, steps
from tendermill.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets
from tendermill.llm.equivalent_sql import equivalent_sql
from tendermill.llm.minhash_dedup import drop_near_duplicates, near_duplicate_groups
from tendermill.llm.superminhash import EMPTY_SLOT, shingle_sets, compute_signatures
from tendermill.llm.texts import Texts
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    find_connected_components,
    generate_text,
    words,
)


def shingles(text: str | None, size: int) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - size + 1, bool(tokens)))
    return {tuple(tokens[start : start + size]) for start in starts}


def brute_force_dedup(rows: list[tuple], shingle_size: int) -> list[tuple]:
    doc_shingles = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(doc_shingles, 2)
        if None not in (left_id, right_id)
        and left
        and 5 * len(left & right) >= 4 * len(left | right)
    ]
    component_ids = find_connected_components((doc_id for doc_id, _ in rows), edges)
    return [
        (
            doc_id,
            len(shingle_set),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, shingle_set in doc_shingles
    ]


def compute_reference_signature(elements: list[int], size: int) -> list[int]:
    signature = [EMPTY_SLOT] * size
    for element in elements:
        permutation = list(range(size))
        random_values = mix64(
            element + np.arange(size, dtype=np.uint64) * GOLDEN_GAMMA
        ).tolist()
        for rank, random_value in enumerate(random_values):
            swap_index = rank + ((random_value >> 32) * (size - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 32 | random_value & 0xFFFFFFFF
            )
    return signature


def test_early_termination_does_not_change_signatures():
    sizes = [1, 0, 2, 300, 9, 40, 0]
    elements = mix64(np.arange(sum(sizes), dtype=np.uint64))
    offsets = lengths_to_offsets(sizes)
    element_sets = [segment.tolist() for segment in np.split(elements, offsets[1:-1])]
    expected = [
        compute_reference_signature(element_set, 24) for element_set in element_sets
    ]
    assert compute_signatures(elements, offsets, 24).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_standard_minhash():
    num_trials, signature_size = 2000, 64
    unions = mix64(np.arange(num_trials * 20, dtype=np.uint64)).reshape(num_trials, 20)
    offsets = np.arange(num_trials + 1) * 15
    left, right = (
        compute_signatures(subsets.ravel(), offsets, signature_size)
        for subsets in (unions[:, :15], unions[:, 5:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.6 * 0.5 * 0.5 / signature_size


@pytest.mark.parametrize("size", [1, 4, 5])
def test_hashed_shingles_preserve_set_sizes_and_overlaps(size):
    texts = [
        *EDGE_CASE_TEXTS,
        "A B c",
        "a\tb\x0bC",
        "É",
        "é",
        "a b " * 4,
        "y" * 99,
        "y" * 98 + "z",
    ]
    hashes, offsets = shingle_sets(Texts.of(pa.array(texts)), size)
    actual = [doc_hashes.tolist() for doc_hashes in np.split(hashes, offsets[1:-1])]
    expected = [shingles(text, size) for text in texts]
    assert list(map(len, actual)) == list(map(len, expected))
    assert [len({*a} & {*b}) for a, b in combinations(actual, 2)] == [
        len(a & b) for a, b in combinations(expected, 2)
    ]


def test_groups_match_brute_force_with_skewed_buckets_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(minhash_dedup, "SETS_PER_BLOCK", 16)
    rng = Random(2)
    base_text, boilerplate, long_text = (
        generate_text(rng, size) for size in (90, 60, 10**5)
    )
    chain_words = words(rng, 200)
    texts = [base_text] * 100 + [
        apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(80)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, size)}"
        for size in range(30, 0, -1)
        for _ in range(2)
    ]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 5)]
    # These 44-word and 54-word texts have a Jaccard similarity of exactly 0.8.
    texts += [" ".join(f"t{n}" for n in range(size)) for size in (44, 54)]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 50),
        long_text[: len(long_text) // 2],
        base_text.upper(),
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = list(enumerate(texts, -5))
    rows += [rows[120], (None, base_text), (rows[200][0], generate_text(rng, 20))]
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows)), brute_force_dedup(rows, 5)
    )


def test_dedup_is_exact_with_saturated_prefilter_and_preserves_columns(
    spark, monkeypatch
):
    monkeypatch.setattr(steps, "_SCREEN_WORDS", 1)
    rng = Random(3)
    expected_rows = [(n, generate_text(rng, 80)) for n in range(100)]
    near_duplicates = [(n + 1000, f"{text} more") for n, text in expected_rows[:30]]
    expected_rows += [
        (100, None),
        (101, ""),
        (None, expected_rows[0][1]),
        (None, None),
        (7, "another text"),
    ]
    rows = [
        *expected_rows,
        *near_duplicates,
        near_duplicates[0],
        expected_rows[50],
        *expected_rows[-5:],
    ]
    schema = "id int, body string, row int, kept int, doc_id int, text int, `a.b` int"
    extra_values = (1, None, 3, 4, 5)
    docs_df = spark.createDataFrame([row + extra_values for row in rows], schema)
    deduplicated_df = drop_near_duplicates(docs_df, id_column="id", text_column="body")
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        row + extra_values for row in expected_rows
    )


def test_query_matches_equivalent_sql(spark, sample_dir):
    result_df = queries.document_duplicates(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, equivalent_sql("document_duplicates"))
