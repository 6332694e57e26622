"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

The model is a sparse logistic regression on word, stem and prefix features. Toxic text often names
an identity group, so a naive model would learn to flag any mention of one. To prevent that, identity
terms are swapped in the labelled sentences, and any resulting change in score is penalised.

Features are binary and weights are non-negative, so adding benign text cannot mask an insult.
Insults tend to co-occur, and a plain fit learns only as many as it needs. Training therefore
applies feature dropout to toxic texts, so that each insult becomes predictive on its own.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.llm import arrays
from tendermill.llm.arrays import (
    run_start_mask,
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    row_sums,
    sigmoid,
)
from tendermill.llm.steps import save, score_texts
from tendermill.llm.texts import (
    Texts,
    rechunk_batches,
    distinct,
    find_words,
    iter_text_chunks,
)
from tendermill.operators.reshape import named

# Terms for identity groups. Terms within one string are grammatically interchangeable.
IDENTITY_TERMS = (
    "african american arab asian atheist bisexual black blind buddhist catholic chinese christian "
    "deaf disabled elderly european female gay hindu hispanic immigrant indian jewish latino "
    "lesbian male mexican muslim nonbinary queer sikh straight transgender white young",
    "africans americans arabs asians atheists buddhists catholics christians europeans gays hindus "
    "immigrants jews latinos lesbians men mexicans muslims refugees sikhs women",
    "boy girl man woman",
)

# Prefixes and suffix-stripped stems let the model generalise to other forms of a word.
PREFIX_BYTES = (4, 5, 6, 7, 8)
ENDING_BYTES = (1, 2, 3)
_SWAPS_PER_SENTENCE = 4

# Below this z-score, a feature's association with toxic texts may be due to chance.
_SIGNIFICANT_Z_SCORE = 5

_IS_WORD_BYTE = np.array([chr(byte).isalnum() or byte > 0x7F for byte in range(256)])


class Rows(NamedTuple):
    """A sparse binary matrix in CSR format: the ``columns`` of nonzero entries and row ``offsets``."""

    columns: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, index_lists: pa.ChunkedArray) -> "Rows":
        columns = pc.list_flatten(index_lists).to_numpy().astype(np.intp)
        return cls(
            columns, lengths_to_offsets(pc.list_value_length(index_lists).to_numpy())
        )

    def keeping(self, mask: np.ndarray) -> "Rows":
        return Rows(self.columns[mask], lengths_to_offsets(mask)[self.offsets])

    def times(self, weights: np.ndarray) -> np.ndarray:
        return row_sums(weights.take(self.columns), self.offsets)

    def column_sums(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, np.repeat(row_weights, np.diff(self.offsets)), num_columns
        )


@dataclass(frozen=True)
class ToxicityClassifier:
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def probability(self, text: Column) -> Column:
        """Return the probability that a text is toxic, using the full text.

        Rows are scored independently. Null or empty text gets the minimum possible score.
        """
        is_active = self.weights > 0
        features = self.features[is_active]
        weights = self.weights[is_active]
        bias = self.bias
        return score_texts(
            text,
            lambda texts: sigmoid(
                known_features(texts, features).times(weights) + bias
            ),
        )


def _word_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a row of feature hashes per distinct word, each word's row index, and text offsets.

    Words are lowercased runs of letters and digits. A hash of 0 marks an absent feature.
    """
    in_word = _IS_WORD_BYTE.take(texts.data)
    # Latin-1 symbols have lead byte C2; general punctuation and symbols have lead byte E2.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        in_word.put(
            np.flatnonzero(texts.data == lead_byte)[:, None] + np.arange(length),
            False,
            "clip",
        )
    word_spans = find_words(texts, in_word)
    distinct_words, word_indices = distinct(
        Texts(texts.data[in_word], lengths_to_offsets(word_spans.lengths))
    )
    words = Texts.of(pc.utf8_lower(distinct_words.to_arrow().cast(pa.string())))
    first_bytes = arrays.sliding_uint64(words.data)[words.offsets[:-1]]
    prefixes = [
        (first_bytes & arrays.BYTE_MASKS[n]) * (words.lengths >= n)
        for n in PREFIX_BYTES
    ]
    stems = [_stem_hashes(words, suffix_length) for suffix_length in ENDING_BYTES]
    hashes = np.stack([words.hashes(), *prefixes, *stems], axis=1)
    return hashes.view(np.int64), word_indices, word_spans.offsets


def _stem_hashes(words: Texts, suffix_length: int) -> np.ndarray:
    """Hash each word minus its suffix, inverted to differ from whole-word hashes; 0 if too short."""
    stem_lengths = np.maximum(words.lengths - suffix_length, 0)
    return ~arrays.hash_spans(words.data, words.offsets[:-1], stem_lengths) * (
        stem_lengths >= min(PREFIX_BYTES)
    )


def _distinct_features_per_text(
    feature_indices: np.ndarray, word_indices: np.ndarray, offsets: np.ndarray
) -> Rows:
    """Collect the distinct feature indices of each text's words, ignoring -1 (no feature)."""
    counts = (feature_indices >= 0).sum(axis=1)
    match_positions = np.flatnonzero(counts[word_indices])
    word = word_indices[match_positions]
    text = np.searchsorted(offsets, match_positions, "right") - 1
    matched_features = feature_indices[feature_indices >= 0][
        concat_ranges(lengths_to_offsets(counts)[word], counts[word])
    ]
    pairs = np.sort(np.repeat(text, counts[word]) << 32 | matched_features)
    pairs = pairs[run_start_mask(pairs)]
    return Rows(
        pairs & 0xFFFFFFFF, np.searchsorted(pairs >> 32, np.arange(len(offsets)))
    )


def known_features(texts: Texts, features: np.ndarray) -> Rows:
    """Return the indices of the given features that occur in each text."""
    hashes, word_indices, offsets = _word_features(texts)
    feature_indices = (
        pc.index_in(hashes.ravel(), pa.array(features)).fill_null(-1).to_numpy()
    )
    return _distinct_features_per_text(
        feature_indices.reshape(hashes.shape), word_indices, offsets
    )


def generate_counterfactuals(
    text: str, identity_terms: Sequence[str]
) -> Iterator[tuple[str, str]]:
    """Yield several (original, swapped) pairs for each sentence containing an identity term."""
    term_to_group = {
        term: group for group in map(str.split, identity_terms) for term in group
    }
    for sentence in re.split(r"[.!?\n]+", text.lower()):
        parts = re.split(r"(\w+)", sentence)
        if term_to_group.keys().isdisjoint(parts):
            continue
        for seed in range(_SWAPS_PER_SENTENCE):
            sentence_hash = zlib.crc32(sentence.encode(), seed)
            yield sentence, "".join(
                _pick_replacement_term(term_to_group.get(part), part, sentence_hash)
                for part in parts
            )


def _pick_replacement_term(
    group: list[str] | None, word: str, sentence_hash: int
) -> str:
    candidates = [term for term in group or () if term != word]
    return candidates[sentence_hash % len(candidates)] if candidates else word


def train_toxicity(
    sample: DataFrame,
    pairing: float = 1.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    max_features: int = 2048,
    max_pairs: int = 50_000,
    sparsity: float = 0.3,
    dropout: float = 0.6,
    steps: int = 600,
) -> ToxicityClassifier:
    """Train the classifier on a ``training_sample`` in which label 1 means toxic.

    ``pairing`` weights the mean squared logit difference over at most ``max_pairs`` counterfactual
    pairs relative to the mean log loss. ``sparsity`` is the L1 penalty, which rises steeply for
    features with low z-scores. ``dropout`` is the per-step feature dropout rate for toxic texts.

    Texts are processed on the executors; only the indices of the top ``max_features`` features are
    collected to the driver. A model trained without toxic examples flags nothing.
    """
    examples = sample.select("text", (F.col("label") == 1).alias("toxic"))
    features, z_scores = _select_toxic_features(examples, max_features)
    labelled = _with_feature_indices(examples, ["text"], features).toArrow()
    # Two Python steps in one task would double the Python workers, which the executor keeps alive.
    pairs_df = save(_counterfactual_pairs(examples, identity_terms)).frame
    encoded_df = _with_feature_indices(pairs_df, ["original", "swapped"], features)
    pairs = encoded_df.orderBy("draw").limit(max_pairs).toArrow()
    weights, bias = fit_weights(
        Rows.of(labelled["text"]),
        labelled["toxic"].to_numpy(),
        (Rows.of(pairs["original"]), Rows.of(pairs["swapped"])),
        pairing * len(labelled) / max(len(pairs), 1),
        sparsity * np.maximum(_SIGNIFICANT_Z_SCORE / z_scores, 1) ** 4,
        dropout,
        steps,
    )
    return ToxicityClassifier(features, weights, bias)


def fit_weights(
    feature_matrix: Rows,
    is_toxic: np.ndarray,
    pairs: tuple[Rows, Rows],
    pairing: float,
    l1_penalties: np.ndarray,
    dropout: float,
    steps: int,
) -> tuple[np.ndarray, float]:
    """Minimise log loss plus ``pairing`` times the squared logit differences plus L1 penalties.

    Uses Adam with projection onto non-negative weights. The last model parameter is the bias.
    """
    original, swapped = pairs
    num_features = len(l1_penalties)
    rng = np.random.default_rng(0)
    dropout_rates = dropout * is_toxic[parent_indices(feature_matrix.offsets)]
    params, first_moment, second_moment = np.zeros((3, num_features + 1))
    for step in range(1, steps + 1):
        masked_features = feature_matrix.keeping(
            rng.random(len(dropout_rates)) >= dropout_rates
        )
        errors = sigmoid(masked_features.times(params) + params[-1]) - is_toxic
        logit_grad = 2 * pairing * (original.times(params) - swapped.times(params))
        pairing_grad = original.column_sums(
            logit_grad, num_features
        ) - swapped.column_sums(logit_grad, num_features)
        # One empty, non-toxic pseudo-example keeps the bias meaningful without training data.
        bias_grad = errors.sum() + sigmoid(params[-1])
        gradient = np.append(
            masked_features.column_sums(errors, num_features)
            + pairing_grad
            + l1_penalties,
            bias_grad,
        )
        first_moment += (gradient - first_moment) * max(0.1, 1 / step)
        second_moment += (gradient**2 - second_moment) * max(0.02, 1 / step)
        params -= (
            0.2 * (1 - step / steps) * first_moment / (np.sqrt(second_moment) + 1e-9)
        )
        np.maximum(params[:-1], 0, out=params[:-1])
    return params[:-1], float(params[-1])


def _select_toxic_features(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most significantly associated with toxic texts, and their z-scores."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches, "text"):
            hashes, word_indices, offsets = _word_features(Texts.of(batch["text"]))
            features, indices = np.unique(hashes, return_inverse=True)
            matrix = _distinct_features_per_text(
                np.where(hashes, indices.reshape(hashes.shape), -1),
                word_indices,
                offsets,
            )
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[
                parent_indices(matrix.offsets)
            ]
            yield pa.record_batch(
                {
                    "feature": features,
                    "texts": np.bincount(matrix.columns, minlength=len(features)),
                    "toxic": np.bincount(
                        matrix.columns[is_toxic], minlength=len(features)
                    ),
                }
            )

    num_examples, num_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
    batch_counts = examples.mapInArrow(
        count_features, "feature long, texts long, toxic long"
    )
    totals = batch_counts.groupBy("feature").agg(
        *named(texts=F.sum("texts"), toxic=F.sum("toxic"))
    )
    text_count = F.col("texts")
    toxic_count = F.col("toxic")
    base_rate = num_toxic / (num_examples + 1)
    variance = (
        text_count * (1 - text_count / (num_examples + 1)) * base_rate * (1 - base_rate)
    )
    z_score = F.try_divide(toxic_count - text_count * base_rate, F.sqrt(variance))
    candidates = totals.withColumn("deviations", z_score).where(
        "deviations > 0 AND toxic > 1"
    )
    top_features = (
        candidates.orderBy(F.desc("deviations"), "feature")
        .limit(max_features)
        .toArrow()
    )
    return top_features["feature"].to_numpy(), top_features["deviations"].to_numpy()


def _with_feature_indices(
    df: DataFrame, columns: list[str], features: np.ndarray
) -> DataFrame:
    """Replace each text column with the indices of the known features it contains."""

    @F.arrow_udf("array<int>")
    def extract_feature_indices(column: pa.Array) -> pa.Array:
        matrices = (
            known_features(Texts.of(column[row_slice]), features)
            for row_slice in iter_text_chunks(column)
        )
        return pa.concat_arrays(
            [
                list_array(indices.astype(np.int32), offsets)
                for indices, offsets in matrices
            ]
        )

    return df.withColumns({name: extract_feature_indices(name) for name in columns})


def _counterfactual_pairs(
    examples: DataFrame, identity_terms: Sequence[str]
) -> DataFrame:
    def swap_identity_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches, "text"):
            texts = batch["text"].to_pylist()
            if pairs := [
                pair
                for text in texts
                for pair in generate_counterfactuals(text, identity_terms)
            ]:
                yield pa.record_batch(list(zip(*pairs)), ["original", "swapped"])

    terms = F.lit(" ".join(identity_terms).split()).cast("array<string>")
    words = F.split(F.lower("text"), r"[^\p{L}\p{N}]+")
    mentions_df = examples.where(F.size(F.array_intersect(words, terms)) > 0)
    pairs_df = mentions_df.mapInArrow(
        swap_identity_terms, "original string, swapped string"
    )
    return pairs_df.withColumn("draw", F.xxhash64("original", "swapped"))
