"""Tests for subword sampling: exact distribution, determinism per key and lossless decoding."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tendermill.llm import queries
from tendermill.llm.piece_sampling import (
    PieceModel,
    decode_pieces,
    encode_pieces,
    sample_ids,
)
from tendermill.llm.texts import Texts
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def model(tokenizer_folder) -> PieceModel:
    return PieceModel.load(str(tokenizer_folder / "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library(tokenizer_folder) -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(tokenizer_folder / "piece_bpe_32k.model")
    )


def sample(
    model: PieceModel, texts: list[str], seeds, alpha: float = 0.5
) -> list[tuple]:
    ids, offsets = sample_ids(
        model, Texts.of(pa.array(texts)), np.array(seeds, np.uint64), alpha
    )
    return [tuple(token_ids.tolist()) for token_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("alpha", [0.0, 0.2])
def test_samples_match_exact_segmentation_distribution(model, library, alpha):
    def enumerate_segmentations(text: str) -> list[tuple]:
        splits = (
            (library.piece_to_id(text[:n]), text[n:]) for n in range(1, len(text) + 1)
        )
        results = [
            (piece_id, *tail)
            for piece_id, suffix in splits
            if piece_id
            for tail in enumerate_segmentations(suffix)
        ]
        return results if text else [()]

    segmentations = enumerate_segmentations("▁then▁at")
    weights = [
        math.exp(alpha * model.log_probabilities[list(ids)].sum())
        for ids in segmentations
    ]
    sample_counts = Counter(sample(model, ["then at"] * 40_000, range(40_000), alpha))
    assert set(sample_counts) <= set(segmentations)
    expected = [weight / sum(weights) for weight in weights]
    assert [sample_counts[ids] / 40_000 for ids in segmentations] == pytest.approx(
        expected, abs=0.008
    )


def test_samples_decode_with_sentencepiece_and_are_batch_independent(model, library):
    @settings(deadline=None)
    @given(st.lists(st.text() | st.text(" a▁\né"), min_size=1, max_size=4))
    def check(texts):
        batch_samples = sample(model, texts, range(len(texts)))
        assert [library.decode(list(ids)) for ids in batch_samples] == texts
        assert batch_samples == [
            sample(model, [text], [seed])[0] for seed, text in enumerate(texts)
        ]

    check()


def test_encoding_round_trips_edge_cases_and_is_deterministic_per_key(spark, model):
    text = "Reproducible segmentations regularise unbelievably well. " * 9
    long_texts = [
        generate_text(Random(8), 450_000),
        "a" * 50_000,
        "😀中é" * 9_000,
        " " * 5_000,
    ]
    rows = [
        *enumerate([text, text, *long_texts, *EDGE_CASE_TEXTS]),
        (0, text),
        (None, text),
    ]
    decoded_rows = (
        decode_pieces(encode_pieces(documents(spark, rows), model), model)
        .toArrow()
        .to_pylist()
    )
    assert Counter((row["doc_id"], row["text"]) for row in decoded_rows) == Counter(
        rows
    )

    def encode_with_seed(seed: int) -> list[int]:
        return encode_pieces(documents(spark, rows[:1]), model, seed=seed).first().ids

    first_ids, other_key_ids, same_key_ids = (
        row["ids"] for row in decoded_rows if row["doc_id"] in (0, 1)
    )
    assert encode_with_seed(0) == first_ids == same_key_ids and first_ids not in (
        other_key_ids,
        encode_with_seed(1),
    )


def test_decode_skips_control_and_invalid_token_ids(spark, model, library):
    ids = [1, *library.encode("a b"), None, -5, 10**6, 2]
    encoded_df = spark.createDataFrame(
        [(ids,), ([],), (None,)], "ids array<int>"
    ).coalesce(1)
    assert [row.text for row in decode_pieces(encoded_df, model).collect()] == [
        "a b",
        "",
        None,
    ]
    assert (
        decode_pieces(encode_pieces(documents(spark, []), model), model).collect() == []
    )


def test_sample_documents_round_trip_losslessly(spark, sample_dir):
    rows = queries.sampled_segmentations(spark, sample_dir).collect()
    assert {row.lossless for row in rows} == {True}
