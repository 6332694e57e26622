"""Test that each task needs only one Python worker, since executors keep every worker they start."""

import re

from pyspark.sql import DataFrame

from tendermill.llm.passage_dedup import deduplicate_passages
from tendermill.llm.toxicity import train_toxicity
from tests.llm.corpora import documents


def count_python_operators(df: DataFrame, capsys) -> int:
    df.explain()
    return len(re.findall(r"EvalPython|InArrow", capsys.readouterr().out))


def test_passage_dedup_uses_one_python_operator_despite_empty_text_filter(
    spark, capsys
):
    passage = " ".join(map(str, range(40)))
    docs_df = documents(spark, [(1, passage), (2, passage), (3, f"{passage}!")])
    deduped_df = deduplicate_passages(docs_df)
    assert count_python_operators(deduped_df, capsys) == 1
    assert sorted(deduped_df.select("doc_id", "text").collect()) == [
        (1, passage),
        (3, "!"),
    ]


def test_term_swapping_and_encoding_run_in_separate_tasks(spark, capsys, monkeypatch):
    # These sentences are synthetic test data.
    rows = [("the women are nitwits", 1), ("the men are kind", 0)] * 5
    train_df = spark.createDataFrame(rows, "text string, label int")
    original_to_arrow = type(train_df).toArrow
    operator_counts = []

    def spy_to_arrow(df: DataFrame):
        operator_counts.append(count_python_operators(df, capsys))
        return original_to_arrow(df)

    monkeypatch.setattr(type(train_df), "toArrow", spy_to_arrow)
    train_toxicity(train_df, steps=1)
    assert max(operator_counts) == 1
