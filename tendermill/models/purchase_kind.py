"""Classify the kind of purchase from title words using multinomial naive Bayes.

The model consists of two tables, one per class and one per word and class. Titles are scored with
joins, so there is no limit on the number of classes or the vocabulary size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendermill.models.holdout import (
    FIRST_TEST_YEAR,
    Predictions,
    in_split,
    with_train_test_split,
)
from tendermill.operators.joins import join_lookup_table
from tendermill.operators.ranking import get_top_n_per_key, build_frequency_order
from tendermill.operators.reshape import named
from tendermill.sources.scratch import materialize

# Pseudo-count for each word and class. The usual value of 1 would over-smooth rare classes.
SMOOTHING = 0.01
ASSUMED_VOCABULARY_SIZE = 2**15

# Each word keeps exact counts for its top classes; all other classes share the next-highest count.
# This limits join fan-out, as a word like "de" would otherwise match a title to every class.
KINDS_PER_WORD = 32

_LABEL_COLUMN = "objeto_proceso"
_OUTPUT_COLUMNS = ("codigo_proceso", "caratula", _LABEL_COLUMN, "row_use")


def classify_titles(
    staging_df: DataFrame,
    test_from: int = FIRST_TEST_YEAR,
    kinds_per_word: int = KINDS_PER_WORD,
) -> Predictions:
    """Return every staging row with the ``predicted_object`` for its title and a ``confidence``.

    Rows with the same words and label are grouped and weighted by their log count, so a heavily
    duplicated title does not dominate its class. Confidence is the top class's posterior,
    normalised over the most frequent classes and those that share a word with the title.
    """
    label = F.col(_LABEL_COLUMN)
    df = with_train_test_split(staging_df, label != "", "unlabelled", test_from).select(
        *_OUTPUT_COLUMNS
    )
    # Uppercasing first also normalises letters that have two lowercase forms.
    title = F.lower(F.upper(F.coalesce("caratula", F.lit(""))))
    words = F.array_distinct(F.regexp_extract_all(title, F.lit(r"[\p{L}\p{M}]+"), 0))
    # Add an empty token to every title so the most frequent classes are always candidates.
    tokenized_df = df.withColumn(
        "wording", F.concat_ws(" ", F.lit(""), F.sort_array(words))
    )
    word = F.explode(F.split("wording", " ")).alias("word")

    examples = tokenized_df.where(in_split("train")).groupBy("wording", label).count()
    aggregations = named(weight=F.sum(1 + F.log("count")), titles=F.sum("count"))
    word_counts = materialize(
        examples.select(word, label, "count").groupBy("word", label).agg(*aggregations)
    )
    if not word_counts.rows:
        null_predictions = [
            "string(null) AS predicted_object",
            "double(null) AS confidence",
        ]
        return Predictions(df.selectExpr("*", *null_predictions), {})

    title_words = tokenized_df.select("wording").distinct().select("wording", word)
    lookup_df = materialize(
        _predict_kinds(
            title_words, _compute_log_probabilities(word_counts.frame, kinds_per_word)
        )
    ).frame
    predictions_df = join_lookup_table(tokenized_df, lookup_df, ["wording"]).drop(
        "wording"
    )
    majority_class = (
        word_counts.frame.where("word = ''")
        .orderBy(*build_frequency_order("titles", _LABEL_COLUMN))
        .first()
    )
    metrics_df = predictions_df.where(in_split("test")).agg(
        *named(
            test_accuracy=F.avg((F.col("predicted_object") == label).cast("int")),
            baseline_accuracy=F.avg(
                (label == majority_class[_LABEL_COLUMN]).cast("int")
            ),
        )
    )
    return Predictions(predictions_df, metrics_df.first().asDict())


def _compute_log_probabilities(
    word_counts: DataFrame, kinds_per_word: int
) -> DataFrame:
    """Compute log ``prior``, ``unseen``-word likelihood and word ``gain`` per word and class."""
    is_word = F.col("word") != ""
    weight = F.col("weight")
    smoothed_total = (
        F.sum(F.when(is_word, weight).otherwise(0))
        + SMOOTHING * ASSUMED_VOCABULARY_SIZE
    )
    class_stats = word_counts.groupBy(_LABEL_COLUMN).agg(
        *named(
            prior=F.log(F.max(F.when(~is_word, weight))),
            unseen=F.log(SMOOTHING / smoothed_total),
        )
    )
    ranked_df = get_top_n_per_key(
        word_counts,
        ["word"],
        build_frequency_order("weight", _LABEL_COLUMN),
        kinds_per_word + 1,
    )
    is_top_class = F.col("position") <= kinds_per_word
    fallback_weight = F.max(F.when(is_top_class, 0).otherwise(weight)).over(
        Window.partitionBy("word")
    )
    gain = F.when(
        is_word, F.log((weight + SMOOTHING) / (fallback_weight + SMOOTHING))
    ).otherwise(0)
    top_classes = (
        ranked_df.withColumn("gain", gain)
        .where(is_top_class)
        .select("word", _LABEL_COLUMN, "gain")
    )
    return materialize(
        join_lookup_table(
            top_classes, materialize(class_stats).frame, [_LABEL_COLUMN], "inner"
        )
    ).frame


def _predict_kinds(title_words: DataFrame, log_probabilities: DataFrame) -> DataFrame:
    num_words = F.size(F.split("wording", " ")) - 1
    score = F.max("prior") + num_words * F.max("unseen") + F.sum("gain")
    joined_df = join_lookup_table(title_words, log_probabilities, ["word"], "inner")
    scored_df = joined_df.groupBy("wording", _LABEL_COLUMN).agg(score.alias("score"))
    score_gap = F.max("score").over(Window.partitionBy("wording")) - F.col("score")
    return (
        scored_df.withColumn("behind", score_gap)
        .groupBy("wording")
        .agg(
            *named(
                predicted_object=F.min(
                    F.when(F.col("behind") == 0, F.col(_LABEL_COLUMN))
                ),
                confidence=1 / F.sum(F.exp(-F.col("behind"))),
            )
        )
    )
