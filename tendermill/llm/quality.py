"""A text classifier on subword embeddings (Joulin, Grave, Bojanowski and Mikolov, 2017).

Words and their character n-grams are hashed into an embedding table. A document is represented by
the mean of its embeddings and classified by a softmax layer. Case and punctuation are preserved,
and consecutive repeats of a word add an extra feature, since all are strong quality signals.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendermill.llm.arrays import GOLDEN_GAMMA, run_start_mask, concat_ranges, row_sums
from tendermill.llm.steps import score_texts
from tendermill.llm.texts import SPACE, Texts, distinct_words, iter_text_chunks

BUCKET_BITS = 18
MAX_NGRAM_LENGTH = 3

# Two reserved embedding rows follow the hash buckets: the repeated-word feature and padding.
_REPEATED = 1 << BUCKET_BITS
_NONE = (1 << BUCKET_BITS) + 1


@dataclass(frozen=True)
class SubwordClassifier:
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probability(self, text: Column, label: int = 1) -> Column:
        """Return the predicted probability of ``label``, computed from the full text.

        Rows are scored independently. Null texts and texts without words are scored by bias alone.
        """
        # The output layer is linear, so it can be applied to each embedding before averaging.
        logits = np.ascontiguousarray((self.embeddings @ self.output).T)
        bias = self.bias

        def score_batch(texts: Texts) -> np.ndarray:
            words, word_indices, offsets = distinct_words(texts)
            buckets, bucket_offsets = word_features(words)
            repeat_counts = row_sums(
                _repeated_word_mask(word_indices, offsets).astype(float), offsets
            )

            def sum_per_text(values: np.ndarray) -> np.ndarray:
                return row_sums(
                    row_sums(values, bucket_offsets).astype(float)[word_indices],
                    offsets,
                )

            counts = sum_per_text((buckets != _NONE).astype(np.int32)) + repeat_counts
            sums = [
                sum_per_text(class_logits.take(buckets))
                + repeat_counts * class_logits[_REPEATED]
                for class_logits in logits
            ]
            return _softmax((np.stack(sums) / np.maximum(counts, 1)).T + bias)[:, label]

        return score_texts(text, score_batch)


def word_features(words: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each word and its character n-grams, with per-word offsets.

    Spaces mark both ends of a word. Positions without a feature are padded with ``_NONE``.
    """
    delimited = (
        np.insert(words.data, words.offsets, SPACE).tobytes().decode(errors="replace")
    )
    code_points = np.frombuffer(
        (delimited + " " * MAX_NGRAM_LENGTH).encode("utf-32-le"), "<u4"
    )
    size = len(delimited) - 1
    is_space = code_points == SPACE
    buckets = np.empty((size, MAX_NGRAM_LENGTH), np.intp)
    rolling_hashes = np.zeros(size, np.uint64)
    crosses_boundary = np.zeros(size, bool)
    for shift in range(MAX_NGRAM_LENGTH):
        rolling_hashes += code_points[shift : shift + size]
        rolling_hashes *= GOLDEN_GAMMA
        if shift > 1:
            crosses_boundary |= is_space[shift - 1 : shift - 1 + size]
        buckets[:, shift] = np.where(
            crosses_boundary, _NONE, rolling_hashes >> 64 - BUCKET_BITS
        )
    # The whole-word hash replaces the unigram for the word's leading space.
    starts = np.flatnonzero(is_space[: size + 1])
    buckets[starts[:-1], 0] = words.hashes() >> 64 - BUCKET_BITS
    return buckets.ravel(), starts * MAX_NGRAM_LENGTH


def _repeated_word_mask(word_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words that equal the previous word in the same text."""
    is_repeat = np.append(~run_start_mask(word_indices), False)
    is_repeat[offsets] = False
    return is_repeat[:-1]


def feature_bags(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    for row_slice in iter_text_chunks(column):
        words, word_indices, offsets = distinct_words(Texts.of(column[row_slice]))
        buckets, bucket_offsets = word_features(words)
        sizes = np.diff(bucket_offsets)
        is_repeat = _repeated_word_mask(word_indices, offsets)
        for start, end in pairwise(offsets):
            features = buckets[
                concat_ranges(
                    bucket_offsets[word_indices[start:end]],
                    sizes[word_indices[start:end]],
                )
            ]
            features = np.append(
                features[features != _NONE],
                np.full(is_repeat[start:end].sum(), _REPEATED),
            )
            unique_buckets, counts = np.unique(
                features.astype(np.int32), return_counts=True
            )
            yield unique_buckets, (counts / max(len(features), 1)).astype(np.float32)


def train_classifier(
    sample_df: DataFrame,
    num_classes: int = 2,
    max_bytes: int = 1 << 24,
    embedding_dim: int = 8,
    min_steps: int = 30_000,
    learning_rate: float = 0.3,
    seed: int = 0,
) -> SubwordClassifier:
    """Fit on a ``training_sample`` by stochastic gradient descent, one document at a time.

    The first documents that fit within ``max_bytes`` are collected to the driver. Training runs for
    enough full epochs to reach ``min_steps``. With no documents, all labels are equally likely.
    """
    valid_df = sample_df.where(F.col("label").between(0, num_classes - 1))
    examples = _limit_sample_bytes(valid_df, max_bytes).toArrow().sort_by("draw")
    bags = list(feature_bags(examples["text"].combine_chunks()))
    targets = np.eye(num_classes, dtype=np.float32)[examples["label"].to_numpy()]

    rng = np.random.default_rng(seed)
    embeddings = np.zeros((_NONE + 1, embedding_dim), np.float32)
    output = rng.normal(0, embedding_dim**-0.5, (embedding_dim, num_classes)).astype(
        np.float32
    )
    bias = np.zeros(num_classes, np.float32)
    epochs = -(-min_steps // len(bags)) if bags else 0
    order = [index for _ in range(epochs) for index in rng.permutation(len(bags))]
    for step_size, index in zip(
        np.linspace(learning_rate, 0, len(order)).tolist(), order
    ):
        buckets, freqs = bags[index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = freqs @ vectors
        error = step_size * (targets[index] - _softmax(hidden @ output + bias))
        # Averaging over many distinct features shrinks the gradient; scale the step to compensate.
        embeddings[buckets] = vectors + np.outer(
            freqs / (freqs @ freqs), output @ error
        )
        output += np.outer(hidden, error) / (1 + hidden @ hidden)
        bias += error / embedding_dim
    return SubwordClassifier(embeddings, output, bias)


def _limit_sample_bytes(sample_df: DataFrame, max_bytes: int) -> DataFrame:
    """Keep a bounded sample's first documents up to ``max_bytes``, skipping oversized ones."""
    sized_df = sample_df.withColumn("size", F.octet_length("text")).where(
        F.col("size") <= max_bytes
    )
    cumulative_df = sized_df.select(
        "draw", F.sum("size").over(Window.orderBy("draw")).alias("total")
    )
    cutoff = (
        cumulative_df.where(F.col("total") <= max_bytes).agg(F.max("draw")).first()[0]
    )
    return sized_df.where(F.col("draw") <= F.lit(cutoff))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
