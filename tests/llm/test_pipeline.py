"""Tests for the corpus pipeline stages. All texts are synthetic, including low-quality and toxic ones."""

from random import Random

from pyspark.sql import functions as F

import corpus_pipeline
from tendermill.llm.steps import save
from tests.llm.corpora import documents, apply_random_edits, generate_text


def write_corpus(spark, corpus_dir, rows: list[tuple], labels: list[tuple]) -> str:
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(str(corpus_dir / "documents.parquet"))
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels_df.coalesce(1).write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = Random(11)

    def make_low_quality_text() -> str:
        return generate_text(rng, 40).upper().replace(" ", "!! ")

    def make_toxic_text() -> str:
        return f"{generate_text(rng, 30)} nitwit {generate_text(rng, 30)}"

    clean = {n: generate_text(rng, 120) for n in range(60)} | {
        60: generate_text(rng, 50_000)
    }
    low_quality = {n: make_low_quality_text() for n in range(100, 130)}
    toxic = {n: make_toxic_text() for n in range(200, 230)}
    duplicates = {300: clean[0], 301: apply_random_edits(rng, clean[1], 1)}
    unique_text = generate_text(rng, 100)
    repeated_passages = {400: f"{unique_text}|{clean[2][:300]}", 401: clean[3][50:350]}
    texts = clean | low_quality | toxic | duplicates | repeated_passages
    labels = [
        (n, int(n not in low_quality), int(n in toxic)) for n in texts if n % 100 < 25
    ]
    corpus_dir = write_corpus(spark, tmp_path, [*texts.items(), (5, clean[5])], labels)

    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    input_dtypes = docs_df.dtypes
    remaining_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [low_quality, toxic, duplicates, [401]]
    ):
        docs_df, remaining_ids = save(
            stage(spark, docs_df, corpus_dir)
        ).frame, remaining_ids.difference(dropped_ids)
        assert {
            row.doc_id for row in docs_df.collect()
        } == remaining_ids and docs_df.dtypes == input_dtypes
    expected = clean | {400: unique_text + "|"}
    actual = sorted(docs_df.select("doc_id", "text", "n_chars").collect())
    assert actual == [(n, text, len(text)) for n, text in expected.items()]
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, corpus_dir)
    assert {row.doc_id for row in packed_df.collect()} == remaining_ids


def test_rows_with_missing_id_or_text_are_packed(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, None), (None, "no id"), (None, None)]
    packed_rows = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, [])
    ).collect()
    assert sorted((row.doc_id or 0, row.length) for row in packed_rows) == [
        (0, 1),
        (0, 3),
        (1, 1),
        (2, 1),
        (3, 1),
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
