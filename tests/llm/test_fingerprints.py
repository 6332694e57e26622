"""Check that subtracting and decoding sketches recovers the exact paragraph diff of two versions."""

from random import Random

from pyspark.sql import functions as F

from tendermill.llm import fingerprints
from tendermill.llm.fingerprints import (
    WIDTH,
    compare_versions,
    difference,
    build_sketch,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, add_conflicting_columns


def make_paragraphs(numbers) -> str:
    return "\n".join(f"Paragraph {number}." for number in numbers)


def extract_paragraph_set(text: str | None) -> set[str]:
    return {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}


def make_version_pairs_df(spark, pairs: list[tuple]):
    return spark.createDataFrame(pairs, "old string, new string").coalesce(1)


def test_diff_matches_paragraph_set_difference(spark):
    rng = Random(3)
    pairs = [
        tuple(make_paragraphs(rng.choices(range(size), k=size)) for _ in range(2))
        for size in (1, 2, 5, 10, 30, 60, 150, 700)
        for _ in range(3)
    ]
    pairs += [(old, new) for old in EDGE_CASE_TEXTS for new in (None, old, "x")]
    pairs += [
        (make_paragraphs(range(20_000)), make_paragraphs(range(3, 20_001))),
        (make_paragraphs([1, 2, 1]), make_paragraphs([2, 1])),
    ]
    input_df = add_conflicting_columns(make_version_pairs_df(spark, pairs)).withColumn(
        "likeness", F.lit("extra")
    )
    result_rows = compare_versions(input_df, "old", "new").collect()
    assert len(result_rows) == len(pairs)
    for row in result_rows:
        old, new = extract_paragraph_set(row.old), extract_paragraph_set(row.new)
        assert (sorted(row.removed), sorted(row.added)) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert row.likeness == (len(old & new) / len(old | new) if old | new else 1)
        assert (row.old_fingerprint == row.new_fingerprint) == (old == new)
        assert len(row.old_fingerprint) < 2200


def test_sketch_width_grows_only_for_large_diffs(spark):
    pairs = [
        (make_paragraphs(range(500)), make_paragraphs(range(shift, 500 + shift)))
        for shift in (2, 300)
    ]
    diff = difference(build_sketch(F.col("old")), build_sketch(F.col("new")))
    (small_diff_width,), (large_diff_width,) = (
        make_version_pairs_df(spark, pairs).select(diff["width"]).collect()
    )
    assert small_diff_width == WIDTH and 200 <= large_diff_width <= 1024


def test_recovers_small_diff_from_stored_fingerprints_alone(spark):
    pair = make_paragraphs(range(99)), make_paragraphs(range(98))
    comparison_df = compare_versions(make_version_pairs_df(spark, [pair]), "old", "new")
    stored_df = spark.createDataFrame(
        comparison_df.select("old_fingerprint", "new_fingerprint").collect()
    )
    diff_column = fingerprints.subtract_and_peel(
        *map(fingerprints.parse_table, stored_df)
    )
    diff, removed_hash = stored_df.select(
        diff_column, F.xxhash64(F.lit(make_paragraphs([98])))
    ).first()
    assert (diff.removed, diff.added, diff.left) == ([removed_hash], [], [])


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark, capsys):
    comparison_df = compare_versions(make_version_pairs_df(spark, []), "old", "new")
    assert comparison_df.collect() == []
    comparison_df.explain()
    assert "Python" not in capsys.readouterr().out
