"""Test Burrows-Wheeler merging against a full sort and passage deduplication against brute force."""

import hashlib
import os
import re
from itertools import compress, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tendermill.llm import queries
from tendermill.llm.anchors import find_runs, route_candidate_passages
from tendermill.llm.burrows_wheeler import merge, transform
from tendermill.llm.passage_dedup import remove_spans, remove_repeated_passages
from tendermill.llm.texts import Texts
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)


def brute_force_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return the document ID, removed spans and retained bytes for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in texts if row[0] is not None), reverse=True
    ):
        min_id_by_window |= {
            text[pos : pos + length]: doc_id for pos in range(len(text) - length + 1)
        }
    results = []
    for doc_id, text in texts:
        keep_mask = bytearray([1]) * len(text)
        for pos in range(len(text) - length + 1 if doc_id is not None else 0):
            if min_id_by_window[text[pos : pos + length]] < doc_id:
                keep_mask[pos : pos + length] = bytes(length)
        spans = [run.span() for run in re.finditer(b"\0+", keep_mask)]
        results.append((doc_id, spans, bytes(compress(text, keep_mask))))
    return results


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("ab\0", min_size=1), min_size=1, max_size=4), st.integers(1, 40)
)
def test_merge_matches_full_sort_order_and_common_prefix_lengths(shards, depth):
    transforms = [
        transform(np.frombuffer(shard.encode(), np.uint8), depth) for shard in shards
    ]
    contexts = [
        (shard * (depth + 1))[start : start + depth]
        for shard, bwt in zip(shards, transforms)
        for start in bwt.starts
    ]
    rows, prefix_lengths = merge(transforms, depth)
    assert [contexts[row] for row in rows] == sorted(contexts)
    expected_prefixes = map(os.path.commonprefix, pairwise(sorted(contexts)))
    assert prefix_lengths.tolist() == [0, *map(len, expected_prefixes)]


@pytest.mark.parametrize("length", [1, 7, 23, 50])
def test_identical_windows_share_anchor_regardless_of_offset(length):
    rng = Random(length)
    texts = [
        generate_text(rng, size, vocabulary=2).encode()
        for size in (17, 30_000, 20, 20_000)
    ]
    batch = Texts.of(pa.array(texts))
    runs = find_runs(batch, length, buckets=5)
    data = batch.data.tobytes()
    anchors = {}
    assert runs.windows.sum() == sum(len(text) - length + 1 for text in texts)
    for anchor, start, count in zip(
        runs.anchors.tolist(), runs.starts.tolist(), runs.windows
    ):
        for pos in range(start, start + count):
            assert anchors.setdefault(data[pos : pos + length], anchor) == anchor


@pytest.mark.parametrize("hot_windows", [60, 60_000])
def test_dedup_matches_brute_force_regardless_of_hot_key_threshold(spark, hot_windows):
    rng = Random(9)
    base = generate_text(rng, 80)
    passage = generate_text(rng, 25)
    long_text = generate_text(rng, 30_000)
    texts = [base] * 40 + [apply_random_edits(rng, base, 2) for _ in range(20)]
    texts += [
        f"{generate_text(rng, 9)} {passage} {generate_text(rng, 9)}" for _ in range(30)
    ]
    texts += [
        long_text,
        long_text[-70:],
        long_text[900:949],
        long_text[2000:2050],
        long_text[300:330],
        long_text[330:360],
    ]
    texts += [
        "ab" * 900,
        "ba" * 40,
        "é" * 40,
        "aé" + "é" * 30,
        generate_text(rng, 20) * 3,
        *EDGE_CASE_TEXTS,
    ]
    texts += [generate_text(rng, 150, vocabulary=2) for _ in range(8)]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    duplicate_id_text = generate_text(rng, 30)
    rows += [
        rows[45],
        (None, base),
        (600, duplicate_id_text),
        (600, duplicate_id_text + " more"),
    ]

    size_options = {
        "block_bytes": 30_000,
        "group_bytes": 4_000,
        "hot_windows": hot_windows,
    }
    deduped_rows = remove_repeated_passages(
        documents(spark, rows), **size_options
    ).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept))
        for row in deduped_rows
    ]
    assert sorted(actual, key=repr) == sorted(brute_force_dedup(rows, 50), key=repr)
    assert {(row["found"], row["a.b"]) for row in deduped_rows} == {("extra", "extra")}


def test_heavily_duplicated_row_is_searched_once(spark):
    text = generate_text(Random(3), 40).encode()
    rows = [(1, 7, text), *[(2, 7, text)] * 500]
    docs_df = spark.createDataFrame(rows, "doc_id long, text_hash long, text binary")
    passages_df = route_candidate_passages(
        docs_df, 50, block_bytes=30_000, hot_windows=1000
    )
    assert sorted(passages_df.select("doc_id", "content").collect()) == [
        (1, text),
        (2, text),
    ]


def test_spans_can_expand_to_utf8_character_boundaries():
    spans = [{"start": 2, "end": 4}, {"start": 6, "end": 8}]
    assert remove_spans("aéé中z".encode(), spans, True) == {
        "spans": [(1, 8)],
        "kept": b"az",
    }


def test_repeated_passages_query_matches_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    expected = []
    for doc_id, spans, retained_bytes in brute_force_dedup(rows, 50):
        num_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(retained_bytes).hexdigest()
        expected.append(
            (doc_id, len(retained_bytes) + num_removed, num_removed, len(spans), digest)
        )
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)
