"""Test that models beat baselines on held-out data, avoid data leakage, and handle edge cases."""

import math
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.models import queries
from tendermill.models.purchase_kind import classify_titles
from tendermill.models.small_firms import score_flags
from tendermill.models.typical_amount import estimate_amounts
from tendermill.models.unit_segments import segment_units
from tendermill.models.volume_forecast import FORECAST_START, forecast_volume
from tendermill.operators.star import StarSchema
from tendermill.schema import FACT_TABLE, MODALITY_TABLE, STAGING_TABLE, UNIT_TABLE
from tendermill.sources.dataset import Dataset
from tests.comparing import assert_same_rows, fetch_sql_rows
from tests.rows import collect_sorted_values, fact_row, frame, staging_row


@pytest.fixture(scope="module")
def dataset(spark, data_root) -> Dataset:
    return Dataset(spark, str(data_root / "sf0.01"))


def test_title_classifier_halves_majority_class_error(dataset):
    predictions = classify_titles(dataset[STAGING_TABLE])
    pdf = predictions.rows.toPandas()
    train, test = (pdf[pdf.row_use == split] for split in ("train", "test"))
    error = (test.predicted_object != test.objeto_proceso).mean()
    assert error <= 0.5 * (test.objeto_proceso != train.objeto_proceso.mode()[0]).mean()
    assert predictions.figures["test_accuracy"] == pytest.approx(1 - error)
    assert (
        len(pdf) == dataset[STAGING_TABLE].count()
        and pdf.confidence.between(0, 1).all()
    )


def add_skewed_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Double the row count by appending duplicates of one row that matches the condition."""
    template_df = df.where(condition).orderBy(*df.columns).limit(1)
    duplicates_df = template_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(df.count())))
    )
    return df.union(duplicates_df.drop("copy"))


def test_title_classifier_is_robust_to_duplicate_titles(dataset):
    staging_df = dataset[STAGING_TABLE]
    second_largest_class = (
        staging_df.groupBy("objeto_proceso").count().orderBy(F.desc("count")).take(2)[1]
    )
    class_filter = (F.col("objeto_proceso") == second_largest_class[0]) & (
        F.col("pub_year") == 2020
    )
    metrics = classify_titles(
        add_skewed_rows(staging_df, class_filter & (F.col("caratula") != ""))
    ).figures
    assert 1 - metrics["test_accuracy"] <= 0.5 * (1 - metrics["baseline_accuracy"])


def test_title_classifier_uses_training_labels_and_ignores_case(spark):
    rows = [
        staging_row(
            caratula="Reparación de techos", objeto_proceso="Obras", pub_year=2020
        ),
        staging_row(caratula="Compra de gasas", objeto_proceso="Bienes", pub_year=None),
        staging_row(caratula="REPARACIÓN DE TECHOS", objeto_proceso="Nueva"),
        staging_row(caratula=None, objeto_proceso=""),
        staging_row(caratula="", objeto_proceso=None),
    ]
    predictions_df = classify_titles(frame(spark, STAGING_TABLE, rows)).rows
    by_title = {row.caratula: row for row in predictions_df.collect()}
    assert (
        by_title["REPARACIÓN DE TECHOS"][-2:] == by_title["Reparación de techos"][-2:]
    )
    assert by_title["REPARACIÓN DE TECHOS"].predicted_object == "Obras"
    assert (
        by_title[None][-3:] == by_title[""][-3:]
        and by_title[None].row_use == "unlabelled"
    )


def test_title_classifier_handles_thousands_of_classes(spark):
    def encode_as_word(number: int) -> str:
        return "".join("abcdefghij"[int(digit)] for digit in f"{number:04}")

    rows = [
        staging_row(
            caratula=f"Compra de {encode_as_word(n)}",
            objeto_proceso=f"Rubro {n}",
            pub_year=year,
        )
        for n in range(2000)
        for year in (2020, 2025)
    ]
    predictions = classify_titles(frame(spark, STAGING_TABLE, rows))
    assert predictions.rows.dropna(subset="predicted_object").count() == len(rows)
    assert predictions.figures["test_accuracy"] == 1


def test_flag_scores_are_robust_to_duplicate_facts(dataset):
    fact_df = dataset[FACT_TABLE]
    is_large = F.col("estimated_amount") > 10**7
    is_outlier = (F.col("pub_year") == 2024) & F.col("is_mipymes") & is_large
    original_metrics, skewed_metrics = (
        score_flags(df).figures
        for df in (fact_df, add_skewed_rows(fact_df, is_outlier))
    )
    assert skewed_metrics["test_auc"] >= max(0.6, original_metrics["test_auc"] - 0.02)


def test_amount_estimates_beat_median_baseline(dataset):
    pdf = (
        estimate_amounts(dataset[FACT_TABLE])
        .rows.toPandas()
        .astype({"estimated_amount": float})
    )
    train, test = (pdf[pdf.row_use == split] for split in ("train", "test"))
    error = np.abs(np.log(test.predicted_amount / test.estimated_amount)).mean()
    baseline_error = np.abs(
        np.log(train.estimated_amount.median() / test.estimated_amount)
    ).mean()
    assert error <= 0.75 * baseline_error


def test_held_out_amounts_do_not_leak_into_estimates(spark, awkward_dir):
    fact_df = Dataset(spark, awkward_dir)[FACT_TABLE]
    altered_amount = F.when(F.col("pub_year") >= 2025, Decimal(1)).otherwise(
        F.col("estimated_amount")
    )
    before, after = (
        dict(estimate_amounts(df).rows.select("fact_id", "predicted_amount").collect())
        for df in (fact_df, fact_df.withColumn("estimated_amount", altered_amount))
    )
    assert after == pytest.approx(before)
    assert all(0 < amount < math.inf for amount in before.values())


def test_flag_scores_rank_positives_above_negatives(dataset):
    predictions = score_flags(dataset[FACT_TABLE])
    pdf = predictions.rows.toPandas()
    test = pdf[pdf.row_use == "test"].astype({"is_mipymes": bool})
    pos_scores = test.probability[test.is_mipymes].values
    neg_scores = test.probability[~test.is_mipymes].values
    auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    assert auc >= 0.6
    assert predictions.figures == pytest.approx(
        {
            "test_auc": auc,
            "expected_true_among_unknown": pdf.probability[
                pdf.row_use == "unknown"
            ].sum(),
        },
        abs=1e-3,
    )


def test_models_handle_null_and_unseen_feature_values(spark):
    train_rows = [
        fact_row(n, str(10**n), pub_year=2020, unit_key=n, is_mipymes=n > 1)
        for n in range(4)
    ]
    null_row = {"fact_id": 8, "process_code": "blank", "currency": "DOP"}
    unseen_row = fact_row(
        9, "-5", unit_key=77, process_object="Otra", pub_year=2**31 - 1
    )
    fact_df = frame(spark, FACT_TABLE, [*train_rows, null_row, unseen_row])
    assert all(
        0 < probability < 1
        for probability in collect_sorted_values(
            score_flags(fact_df).rows, "probability"
        )
    )
    estimates = collect_sorted_values(
        estimate_amounts(fact_df).rows, "predicted_amount"
    )
    assert all(0.99 < amount < 1001 for amount in estimates)


def test_predictions_are_constant_with_one_training_row_and_null_with_none(spark):
    fact_df = frame(
        spark,
        FACT_TABLE,
        [fact_row(1, "50", pub_year=2020), fact_row(2, "9", is_mipymes=True)],
    )
    labelled_rows = [staging_row(pub_year=2020), staging_row(objeto_proceso="Otra")]
    staging_df = frame(spark, STAGING_TABLE, labelled_rows)
    assert collect_sorted_values(
        estimate_amounts(fact_df).rows, "predicted_amount"
    ) == pytest.approx([50, 50])
    assert collect_sorted_values(score_flags(fact_df).rows, "probability") == [0, 0]
    assert (
        collect_sorted_values(classify_titles(staging_df).rows, "predicted_object")
        == ["Suministros"] * 2
    )

    assert (
        collect_sorted_values(
            estimate_amounts(fact_df, test_from=2000).rows, "predicted_amount"
        )
        == [None] * 2
    )
    assert (
        collect_sorted_values(score_flags(fact_df, test_from=2000).rows, "probability")
        == [None] * 2
    )
    assert (
        collect_sorted_values(
            classify_titles(staging_df, test_from=2000).rows, "confidence"
        )
        == [None] * 2
    )


def test_segments_are_compact_and_do_not_depend_on_partitioning(dataset):
    segmented_df = segment_units(StarSchema(dataset))
    units = segmented_df.toPandas()
    shares = units[["mipymes_share", "large_share", "supplies_share"]]
    features = np.c_[np.log(units.fact_rows), shares]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(units.segment) == {1, 2, 3, 4, 5}
    centroids = np.array(
        [features[units.segment == segment].mean(axis=0) for segment in range(1, 6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) + 1 == units.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(units)), units.segment - 1].sum()
        <= 0.7 * (features**2).sum()
    )

    repartitioned_star = StarSchema(
        {
            FACT_TABLE: dataset[FACT_TABLE].repartition(5),
            UNIT_TABLE: dataset[UNIT_TABLE],
        }
    )
    assert_same_rows(segment_units(repartitioned_star), segmented_df)


def test_segmented_unit_shares_match_sql(spark, awkward_dir):
    expected = fetch_sql_rows(awkward_dir, "FROM $unit_buying_shares")
    assert_same_rows(
        queries.segment_purchasing_units(spark, awkward_dir).drop("segment"), expected
    )


def test_identical_units_are_assigned_same_segment(spark):
    fact_df = frame(
        spark, FACT_TABLE, [fact_row(key, unit_key=key) for key in range(3)]
    )
    unit_df = frame(spark, UNIT_TABLE, [(key, key, "Igual") for key in range(3)])
    assert collect_sorted_values(
        segment_units(StarSchema({FACT_TABLE: fact_df, UNIT_TABLE: unit_df})), "segment"
    ) == [1, 1, 1]


def test_forecast_beats_prior_year_mean_without_data_leakage(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    tables = Dataset(spark, data_dir)
    forecast_df = forecast_volume(StarSchema(tables)).rows
    baseline_means = dict(fetch_sql_rows(data_dir, "FROM $baseline_monthly_volume"))
    assert forecast_df.count() == 18 * len(baseline_means)
    test_rows = forecast_df.where(F.col("month_start") < date(2026, 7, 1)).collect()
    error = sum(abs(row.forecast_rows - row.actual_rows) for row in test_rows)
    assert error <= 0.8 * sum(
        abs(baseline_means[row[0]] - row.actual_rows) for row in test_rows
    )

    history_df = tables[FACT_TABLE].where(F.col("publication_date") < FORECAST_START)
    history_only_forecast_df = forecast_volume(
        StarSchema({FACT_TABLE: history_df, MODALITY_TABLE: tables[MODALITY_TABLE]})
    ).rows
    assert_same_rows(
        history_only_forecast_df.drop("actual_rows"), forecast_df.drop("actual_rows")
    )


def test_forecast_is_robust_to_single_month_spike(spark, data_root):
    tables = Dataset(spark, str(data_root / "sf0.1"))
    fact_df = (
        StarSchema(tables)
        .facts_with("modality_name", how="inner")
        .drop("modality_name")
    )
    skewed_df = add_skewed_rows(fact_df, F.year("publication_date") == 2023)
    metrics = forecast_volume(
        StarSchema({FACT_TABLE: skewed_df, MODALITY_TABLE: tables[MODALITY_TABLE]})
    ).figures
    assert metrics["test_error"] <= 0.8 * metrics["baseline_error"]


def test_forecast_includes_actual_counts(spark, awkward_dir):
    forecast_df = queries.forecast_monthly_volume(spark, awkward_dir)
    expected = fetch_sql_rows(awkward_dir, "FROM $actual_monthly_volume")
    assert_same_rows(
        forecast_df.where("actual_rows > 0").drop("forecast_rows"), expected
    )
    assert all(
        0 <= forecast < math.inf
        for forecast in collect_sorted_values(forecast_df, "forecast_rows")
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.classify_process_object,
        queries.estimate_missing_amounts,
        queries.score_mipymes_flag,
        queries.segment_purchasing_units,
        queries.forecast_monthly_volume,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
