"""Evaluate the classifiers against held-out labels. The insults here are synthetic test data."""

import zlib
from random import Random

import pytest
from pyspark.sql import functions as F

from tendermill.llm import queries
from tendermill.llm.labelled import training_sample
from tendermill.llm.quality import train_classifier
from tendermill.llm.toxicity import (
    IDENTITY_TERMS,
    generate_counterfactuals,
    train_toxicity,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

TRAINERS = [
    lambda training_df: train_classifier(training_df, min_steps=2000),
    train_toxicity,
]


def make_training_df(spark, examples: list[tuple[str, int]]):
    rows = [(index, *example) for index, example in enumerate(examples)]
    return spark.createDataFrame(rows, "draw long, text string, label int").coalesce(2)


def score_texts(spark, model, texts: list[str | None]) -> list[float]:
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.probability(F.col("text"))
    )
    return [score for _, score in sorted(scored_df.collect())]


@pytest.mark.parametrize(
    ("query", "label", "least_recall"),
    [
        (queries.document_quality, "quality", 0.98),
        (queries.document_toxicity, "toxic", 0.85),
    ],
)
def test_held_out_recall_and_false_positive_rate_meet_thresholds(
    spark, data_root, query, label, least_recall
):
    data_dir = str(data_root / "sf0.1")
    predictions_df = query(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        predictions_df.where("held_out").groupBy(label).avg("predicted").collect()
    )
    assert positive_rates[1] >= least_recall and positive_rates[0] <= 0.02


def test_training_sample_respects_size_limit_and_excludes_held_out_labels(spark):
    docs_df = documents(
        spark, [*((n, str(n)) for n in range(60)), (1, "1"), (None, "x"), (61, None)]
    )
    rows = [*((n, 1) for n in range(62)), (1, 0), (2, None), (None, 0)]
    labels_df = spark.createDataFrame(rows, "doc_id long, good int")
    training_ids = [n for n in (*range(60), 61) if zlib.crc32(str(n).encode()) % 5]
    expected = [("" if n == 61 else str(n), int(n != 1)) for n in training_ids]
    assert_same_rows(
        training_sample(docs_df, labels_df, "good", 100).drop("draw"), expected
    )
    assert training_sample(docs_df, labels_df, "good", 10).count() in (9, 10)


@pytest.mark.parametrize("train", TRAINERS)
def test_scores_edge_case_and_long_texts_independently_of_other_rows(spark, train):
    rng = Random(4)
    examples = [
        (generate_text(rng, 9) + " vile!!" * (n % 2) * 5, n % 2) for n in range(100)
    ]
    model = train(
        make_training_df(
            spark, [*examples, *((text or "", 0) for text in EDGE_CASE_TEXTS)]
        )
    )
    neutral_text = generate_text(rng, 300_000)
    scores = score_texts(
        spark,
        model,
        [
            neutral_text,
            neutral_text + " vile!!" * 300_000,
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS[::-1],
        ],
    )
    assert scores[0] < 0.5 < scores[1]
    assert scores[2:] == scores[:1:-1] and all(0 <= score <= 1 for score in scores)
    assert (
        score_texts(spark, model, [None]) == scores[2:3]
        and score_texts(spark, model, []) == []
    )


@pytest.mark.parametrize(("train", "expected"), list(zip(TRAINERS, [0.5, 0])))
def test_model_trained_on_empty_input_rejects_no_documents(spark, train, expected):
    model = train(make_training_df(spark, []))
    assert score_texts(spark, model, ["any text", None]) == pytest.approx(
        [expected] * 2, abs=0.01
    )


def test_generates_counterfactuals_only_for_sentences_with_identity_terms():
    pairs = list(
        generate_counterfactuals(
            "It rains. Two Muslims sang!\nA germane point.", IDENTITY_TERMS
        )
    )
    assert {original for original, _ in pairs} == {" two muslims sang"}
    replacement_terms = {counterfactual.split()[1] for _, counterfactual in pairs}
    assert replacement_terms <= set(IDENTITY_TERMS[1].split()) - {"muslims"}


def test_counterfactual_pairing_allows_neutral_mentions_and_flags_insults(spark):
    rng = Random(5)
    targeted_groups = ["muslims", "gays"]
    untargeted_groups = ["americans", "men", "christians"]
    # Only half of the toxic examples share an insult, so the identity term is the easier feature to learn.
    insults = ["vermin" if n % 2 else f"rude{n}x"[::-1] for n in range(120)]
    examples = [
        (f"{rng.choice(targeted_groups)} are {insult}", 1) for insult in insults
    ]
    examples += [
        (f"{rng.choice(untargeted_groups)} are {generate_text(rng, 1)}", 0)
        for _ in range(400)
    ]
    neutral_texts = [f"{group} are here" for group in targeted_groups]
    toxic_texts = [
        f"{group} are vermin" for group in targeted_groups + untargeted_groups
    ]

    baseline_model, paired_model = (
        train_toxicity(make_training_df(spark, examples), pairing_weight)
        for pairing_weight in (0, 1)
    )
    assert min(score_texts(spark, baseline_model, neutral_texts)) > 0.9
    scores = score_texts(spark, paired_model, neutral_texts + toxic_texts)
    assert max(scores[:2]) < 0.5 < min(scores[2:])


def test_flags_single_insults_seen_only_with_other_insults_in_training(spark):
    rng = Random(6)
    insults = ["vermin", "wretch", "dolt", "lout"]
    examples = [
        (f"{generate_text(rng, 9)} oaf {' '.join(rng.sample(insults, 2))}", 1)
        for _ in range(40)
    ]
    examples += [(generate_text(rng, 12), 0) for _ in range(300)]
    model = train_toxicity(make_training_df(spark, examples))
    neutral_score, *toxic_scores = score_texts(
        spark, model, [generate_text(rng, 5000), *insults]
    )
    assert neutral_score < 0.5 < min(toxic_scores)
