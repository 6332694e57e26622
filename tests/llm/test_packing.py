"""Tests for tokenization parity with the reference tokenizer and for efficient sequence packing."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tendermill.llm.packing import assemble_sequences, pack_pieces
from tendermill.llm.packing_patterns import (
    enumerate_exact_fits,
    fit_counts,
    pack_best_fit,
    plan_patterns,
)
from tendermill.llm.tokenizing import Vocabulary, WordwiseEncoder, token_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"  \n\t'sa1é©.中😀\u00a0\u2003\u3000\x85\x1c",
    "'ll",
    " the",
    "<|endoftext|>",
    "<|",
]
TEXT_STRATEGY = st.one_of(
    st.none(),
    st.text(),
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
)


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_folder) -> str:
    return str(tokenizer_folder / "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoder(tokenizer_file) -> WordwiseEncoder:
    return WordwiseEncoder(Vocabulary.load(tokenizer_file))


@pytest.fixture(scope="module")
def tokenize(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode(encoder: WordwiseEncoder, texts: list[str | None]) -> list[list[int]]:
    batches = encoder.encode(pa.array(texts, pa.string()))
    return [
        token_ids.tolist()
        for _, ids, offsets in batches
        for token_ids in np.split(ids, offsets[1:-1])
    ]


@settings(deadline=None, max_examples=400)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=8))
def test_wordwise_encoding_matches_reference_tokenizer(encoder, tokenize, texts):
    assert encode(encoder, texts) == list(map(tokenize, texts))


def test_latin_character_classes_match_reference_tokenizer(encoder, tokenize):
    texts = [f"a{c}b {c}{c} 1{c}. {c}\n" for c in map(chr, range(0x300))]
    assert encode(encoder, texts) == list(map(tokenize, texts))


def test_encodes_long_runs_without_word_boundaries(encoder, tokenize):
    texts = ["ab" * 600_000, "a" + " " * 1_100_000 + "b"]
    assert encode(encoder, texts) == list(map(tokenize, texts))


def test_rejects_non_byte_level_tokenizer(tokenizer_folder):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(str(tokenizer_folder / "word_bpe_49k.json"))


@pytest.mark.parametrize("pieces", [0, 1, 500, 10**5, 10**11])
def test_plan_packs_all_pieces_with_near_optimal_sequence_count(pieces):
    weights = np.append(0, np.exp(-np.arange(128) / 50))
    histogram = np.random.default_rng(7).multinomial(pieces, weights / weights.sum())
    plan = plan_patterns(histogram)
    packed_counts = np.zeros_like(histogram)
    for num_sequences, runs in plan:
        assert sum(length * count for length, count in runs) <= 128
        for length, count in runs:
            packed_counts[length] += num_sequences * count
    assert packed_counts.tolist() == histogram.tolist()
    assert (
        sum(pattern.sequences for pattern in plan)
        <= 1.01 * histogram @ np.arange(129) / 128 + 1
    )


def test_fitted_patterns_outperform_best_fit_on_adversarial_input():
    histogram = np.bincount([4] * 1000 + [3] * 2000, minlength=11)
    assert enumerate_exact_fits(histogram).T.tolist() == [[4, 3, 3]]
    assert fit_counts(enumerate_exact_fits(histogram), histogram) == pytest.approx(
        [1000]
    )
    plans = plan_patterns(histogram), pack_best_fit(histogram)
    assert [sum(pattern.sequences for pattern in plan) for plan in plans] == [
        1000,
        1167,
    ]


def test_documents_round_trip_through_packed_sequences(
    scattered, tokenizer_file, tokenize
):
    rng = Random(7)
    texts = [generate_text(rng, rng.randrange(30)) for _ in range(150)] + [
        "a copy"
    ] * 100
    texts += [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        generate_text(rng, 20_000),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    packed_df = pack_pieces(
        token_pieces(documents(scattered, rows), tokenizer_file, 64), 64
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    expected = Counter()
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for doc_id, text in rows:
        ids = (*tokenize(text), 0)
        for piece, end in enumerate(reversed(range(len(ids), 0, -64))):
            expected[doc_id, piece, max(end - 64, 0), ids[max(end - 64, 0) : end]] += 1
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
        token_ids = np.frombuffer(sequences[row.sequence_id].ids, "<u4")[row.offset :][
            : row.length
        ]
        actual[row.doc_id, row.piece, row.start, tuple(token_ids.tolist())] += 1
    assert actual == expected and max(sequence_lengths.values()) == 64


def test_overwrites_conflicting_columns_and_rejects_oversized_pieces(spark):
    pieces_df = add_conflicting_columns(spark.range(1, 4))
    packed_rows = pack_pieces(pieces_df, 3, length_column="id").collect()
    assert sorted((row.id, row.offset, row.record) for row in packed_rows) == [
        (1, 2, "extra"),
        (2, 0, "extra"),
        (3, 0, "extra"),
    ]
    with pytest.raises(ValueError, match="from 1 to 2"):
        pack_pieces(pieces_df, 2, length_column="id")


def test_empty_pieces_get_null_sequence_id_and_offset(spark):
    pieces_df = spark.createDataFrame(
        [(1, None), (2, 0), (3, 2)], "id long, length long"
    )
    assert sorted(pack_pieces(pieces_df, 3).collect()) == [
        (1, None, None, None),
        (2, 0, None, None),
        (3, 2, 0, 0),
    ]
