"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\x00\x00",
    "ñandú 😀 中文 é",
    "a  b\r\n\r\n c ",
    "▁ ▁▁x",
]

# Names of the operators' intermediate and output columns, plus one name that requires quoting.
CONFLICTING_COLUMNS = "kept spans shard slot ids row record position found start length offset a.b".split()


def words(rng: Random, num_words: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary):x}" for _ in range(num_words)]


def generate_text(rng: Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(words(rng, num_words, vocabulary))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    tokens = text.split(" ")
    for word in words(rng, num_edits):
        tokens[rng.randrange(len(tokens))] = word
    return " ".join(tokens)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and the conflicting columns in up to two partitions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return add_conflicting_columns(spark.createDataFrame(table).coalesce(2))


def find_connected_components(
    nodes: Iterable[int | None], edges: Iterable[tuple[int, int]]
) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
