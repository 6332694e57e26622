"""Byte-level BPE tokenization of documents, split into pieces that fit the sequence length."""

import json
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from tendermill.llm.arrays import (
    binary_array,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
)
from tendermill.llm.texts import (
    SPACE,
    Texts,
    rechunk_batches,
    release_memory,
    iter_text_chunks,
)
from tendermill.operators.reshape import named

# Approximate batch size. Each distinct word is tokenized once per batch.
_VOCABULARY_SPAN_BYTES = 1 << 25
_WORDS_PER_CALL = 1 << 9

# The regex that byte-level BPE tokenizers use to split text before applying merges.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The largest byte in the UTF-8 encoding of any character up to U+027F.
_LAST_LATIN_BYTE = 0xC9
_MAX_LATIN_WORD_LENGTH = 256


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize into one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``eos_token_id`` is appended to each document. Documents longer than ``capacity`` are split into
    full pieces, except that the first may be shorter. Token ids are little-endian uint32.

    Null or empty text yields a piece with only the EOS token. Duplicate rows and rows with a null
    id are tokenized like any other. Other columns are ignored, and empty input returns no rows.
    """
    vocabulary = Vocabulary.load(tokenizer_file)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in rechunk_batches(batches, "text", _VOCABULARY_SPAN_BYTES):
            encoder = encoder or WordwiseEncoder(vocabulary)
            for row_slice, ids, offsets in encoder.encode(batch["text"]):
                ids_with_eos = np.insert(ids, offsets[1:], eos_token_id)
                yield _split_into_pieces(
                    batch["doc_id"][row_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    capacity,
                )

    text = F.make_valid_utf8(F.col(text_column).cast("string"))
    input_columns = named(doc_id=F.col(id_column).cast("long"), text=text)
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(*input_columns).mapInArrow(tokenize, schema)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = concat_ranges(0, piece_counts)
    end = (
        doc_lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": binary_array(ids, lengths_to_offsets(end - start)),
        }
    )


class Vocabulary(NamedTuple):
    """A tokenizer's JSON ``definition``, its mapping of token bytes to ids, and its added tokens."""

    definition: str
    ids: dict[bytes, int]
    added: dict[str, int]

    @classmethod
    def load(cls, tokenizer_file: str) -> "Vocabulary":
        """Load a byte-level BPE tokenizer, which must preserve text and have ids in merge order."""
        definition = Tokenizer.from_file(tokenizer_file).to_str()
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        boundary_options = ("lstrip", "rstrip", "single_word")
        if (
            (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex"))
            != ("ByteLevel", True)
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or " " in "".join(added_tokens)
            or any(
                token[option]
                for token in config["added_tokens"]
                for option in boundary_options
            )
            or (
                np.diff([model["vocab"]["".join(pair)] for pair in model["merges"]])
                <= 0
            ).any()
        ):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer"
            )

        # Visible bytes map to themselves; the rest are stored as code points starting at 256.
        remapped_bytes = [
            byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(remapped_bytes, 256))
        tokens = (
            (token, token_id)
            for token, token_id in model["vocab"].items()
            if token not in added_tokens
        )
        ids = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in tokens
        }
        return cls(definition, ids, added_tokens)


class WordwiseEncoder:
    """Produces the same ids as a byte-level tokenizer, encoding each distinct word only once.

    These tokenizers always split before a space that follows a non-whitespace character, so the
    words between those boundaries can be encoded independently. Latin-script words use tiktoken,
    which applies the same merges several times faster. Other words use the original tokenizer,
    since tiktoken may classify newer characters differently and fails on very long runs.
    """

    def __init__(self, vocabulary: Vocabulary):
        definition, ids, added_tokens = vocabulary
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.latin = Encoding(
            "latin",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ids,
            special_tokens=added_tokens,
        )
        token_to_id = ids | {
            token.encode(): token_id for token, token_id in added_tokens.items()
        }
        self.token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int64)
        self.token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))

    def encode(
        self, column: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, token ids and per-row token offsets of each chunk."""
        row_slices = list(iter_text_chunks(column))
        words, text_offsets = zip(
            *(_split_words(Texts.of(column[row_slice])) for row_slice in row_slices)
        )
        encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
        word_indices = encoded.indices.to_numpy()
        chunk_starts = lengths_to_offsets([len(chunk) for chunk in words])
        # Neither NumPy nor the tokenizers can reuse freed memory still held by Arrow's pool.
        del words
        release_memory()
        ids, starts, counts = self._encode_each(Texts.of(encoded.dictionary))
        for row_slice, offsets, chunk_start in zip(
            row_slices, text_offsets, chunk_starts
        ):
            indices = word_indices[chunk_start : chunk_start + offsets[-1]]
            lengths = counts.take(indices)
            yield row_slice, ids.take(
                concat_ranges(starts.take(indices), lengths)
            ), lengths_to_offsets(lengths)[offsets]

    def _encode_each(self, words: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode words in batches, returning all ids and each word's offset and token count."""
        starts = words.offsets[:-1]
        # Mid-text words split at the same boundaries when concatenated; others are encoded separately.
        is_batchable = (words.data[starts] == SPACE) & _ends_with_non_whitespace(
            words.data, words.offsets[1:]
        )
        is_latin = np.maximum.reduceat(words.data, starts) <= _LAST_LATIN_BYTE
        is_latin &= words.lengths <= _MAX_LATIN_WORD_LENGTH
        order = np.lexsort([is_batchable, is_latin])
        sorted_words = Texts.of(words.to_arrow().take(order))
        is_latin = is_latin[order]
        is_batch_start = (
            ~is_batchable[order]
            | run_start_mask(is_batchable[order])
            | run_start_mask(is_latin)
        )
        is_batch_start[::_WORDS_PER_CALL] = True
        lines = binary_array(
            sorted_words.data, sorted_words.offsets[np.append(is_batch_start, True)]
        )
        encoded_lines = map(
            self._encode_line,
            lines.cast(pa.string()).to_pylist(),
            is_latin[is_batch_start],
        )
        ids = np.fromiter(chain.from_iterable(encoded_lines), "<u4")
        token_offsets = np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]), sorted_words.offsets
        )
        inverse_order = np.argsort(order, kind="stable")
        return ids, token_offsets[inverse_order], np.diff(token_offsets)[inverse_order]

    def _encode_line(self, line: str, is_latin: bool) -> list[int]:
        if is_latin:
            return self.latin.encode(line, allowed_special="all")
        return self.tokenizer.encode(line, add_special_tokens=False).ids


def _ends_with_non_whitespace(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return whether the character before each end offset is guaranteed not to be whitespace.

    All non-ASCII whitespace starts with byte C2, or is a three-byte sequence starting with E1 to E3.
    """
    last, second_last, third_last = (
        data[np.maximum(ends - lookback, 0)] for lookback in (1, 2, 3)
    )
    return (
        (last > SPACE)
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )


def _split_words(texts: Texts) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the words, including their leading spaces, and the word offsets of each text."""
    space_positions = np.flatnonzero(texts.data == SPACE)
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[space_positions] = _ends_with_non_whitespace(
        texts.data, space_positions
    )
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(texts.data, boundaries), np.searchsorted(
        boundaries, texts.offsets
    )
