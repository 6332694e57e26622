"""Sample labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.llm.steps import save
from tendermill.operators.ranking import get_top_n_per_key

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Return true for ids in the evaluation holdout (one fifth of all ids) and false for null."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % FOLDS).eqNullSafe(0)


def training_sample(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Return ``draw``, ``text`` and ``label`` for up to ``max_rows`` documents outside the holdout.

    Documents are sampled by id hash, so the result is deterministic. Null ids and labels are
    ignored. An id with multiple labels gets the most frequent one, with ties going to the smallest.
    An id with multiple texts gets the one with the smallest hash.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_column).cast("int").alias("label")
    ).dropna()
    label_mode = F.mode("label", deterministic=True).alias("label")
    train_labels = (
        valid_labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(label_mode)
    )
    sampled_labels = (
        train_labels.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    matched = texts.join(F.broadcast(sampled_labels), "doc_id")
    deduplicated = get_top_n_per_key(matched, ["draw"], [F.xxhash64("text")])
    return save(
        deduplicated.select("draw", F.make_valid_utf8("text").alias("text"), "label")
    ).frame
