"""Queries that run the corpus operators with production parameters on a dataset's full tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.llm.embedding_dedup import embedding_groups
from tendermill.llm.html_extraction import extract_main_text
from tendermill.llm.labelled import held_out, training_sample
from tendermill.llm.minhash_dedup import near_duplicate_groups
from tendermill.llm.packing import pack_pieces
from tendermill.llm.passage_dedup import remove_repeated_passages
from tendermill.llm.piece_sampling import PieceModel, decode_pieces, encode_pieces
from tendermill.llm.quality import train_classifier
from tendermill.llm.sharding import assign_shards, rendezvous_shard
from tendermill.llm.tokenizing import token_pieces
from tendermill.llm.toxicity import train_toxicity
from tendermill.operators.reshape import named

SHARDS = 8
SEQUENCE_TOKENS = 2048

# Minimum scores (inclusive) for classifying a document as high quality or toxic.
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

# Maximum number of labelled documents used to train each classifier.
QUALITY_EXAMPLES = 5_000
TOXICITY_EXAMPLES = 12_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings that have the same label and a cosine similarity of at least 0.98."""
    return embedding_groups(
        read_table(spark, folder, "embeddings"), 0.98, label_column="label"
    )


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 0.8."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=4
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight equal-weight shards, and report their shard if a ninth is added."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    metadata_df = read_table(spark, folder, "documents").select(
        "doc_id",
        *named(
            size=F.length(text).cast("long") + 1,
            text_crc32=F.crc32(text),
            law=F.lit("key"),
        ),
    )
    grown_shard = rendezvous_shard(F.col("doc_id"), [1] * (SHARDS + 1))
    return assign_shards(metadata_df, "doc_id", [1] * SHARDS).withColumn(
        "grown_shard", grown_shard
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics for removing 50-byte substrings seen in earlier documents."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeated_passages(documents, length=50).select(
        "doc_id",
        *named(
            n_bytes=n_bytes,
            n_removed=n_bytes - F.length("kept"),
            n_spans=F.size("spans").cast("long"),
            kept_sha256=F.sha2("kept", 256),
        ),
    )


def quality_score(spark: SparkSession, folder: str) -> Column:
    """Train a quality classifier on the dataset's labels and score the ``text`` column."""
    sample_df = _load_training_sample(spark, folder, "quality", QUALITY_EXAMPLES)
    return train_classifier(sample_df).probability(F.col("text"))


def toxicity_score(spark: SparkSession, folder: str) -> Column:
    """Train a toxicity classifier on the dataset's labels and score the ``text`` column."""
    sample_df = _load_training_sample(spark, folder, "toxic", TOXICITY_EXAMPLES)
    return train_toxicity(sample_df).probability(F.col("text"))


def _load_training_sample(
    spark: SparkSession, folder: str, label: str, max_rows: int
) -> DataFrame:
    documents, labels = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    return training_sample(documents, labels, label, max_rows)


def _predict_labels(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_df = documents.select(
        "doc_id", *named(held_out=held_out(F.col("doc_id")), score=score)
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = read_table(spark, folder, "documents")
    return _predict_labels(documents, quality_score(spark, folder), QUALITY_THRESHOLD)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    documents = read_table(spark, folder, "documents")
    return _predict_labels(documents, toxicity_score(spark, folder), TOXICITY_THRESHOLD)


def _tokenizer_file(tokenizer_folder: str | None, name: str) -> str:
    return os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], name)


def packing_layout(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences and a checksum of its ids."""
    tokenizer_path = _tokenizer_file(tokenizer_folder, "byte_bpe_50k.json")
    pieces = token_pieces(documents, tokenizer_path, SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return packing_layout(read_table(spark, folder, "documents"))


def sampled_segmentations(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Sample a segmentation of each document and report whether it round-trips losslessly."""
    model = PieceModel.load(_tokenizer_file(tokenizer_folder, "piece_bpe_32k.model"))
    digest = F.sha2("text", 256)
    documents = read_table(spark, folder, "documents")
    encoded_df = encode_pieces(
        documents.select("doc_id", "text", digest.alias("text_sha256")), model
    )
    return decode_pieces(encoded_df, model).select(
        "doc_id",
        "ids",
        *named(
            n_pieces=F.coalesce(F.array_size("ids"), F.lit(0)).cast("long"),
            decoded_sha256=digest,
            lossless=digest.eqNullSafe(F.col("text_sha256")),
        ),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(read_table(spark, folder, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)
