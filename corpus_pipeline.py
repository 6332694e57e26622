"""Build packed training sequences from a raw corpus: filter, deduplicate, then pack.

Each stage processes the full output of the previous stage and is materialized to the shared
checkpoint directory before the next stage runs. ``sf_dir`` is the directory containing the
``documents`` and ``labels`` tables used to train the two classifiers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.llm import queries
from tendermill.llm.minhash_dedup import drop_near_duplicates
from tendermill.llm.passage_dedup import deduplicate_passages
from tendermill.llm.steps import save


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. Null texts are scored as empty."""
    return docs.where(queries.quality_score(spark, sf_dir) >= queries.QUALITY_THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier flags. Null texts are scored as empty."""
    return docs.where(
        queries.toxicity_score(spark, sf_dir) < queries.TOXICITY_THRESHOLD
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Rows with no ID or no words are kept."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ bytes that occur in an earlier document and recompute ``n_chars``.

    Documents whose text is entirely removed are dropped. Null and empty texts pass through.
    """
    deduplicated = deduplicate_passages(docs, length=50)
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null texts are treated as empty."""
    return queries.packing_layout(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input produces an empty result."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir)).frame
    return docs
