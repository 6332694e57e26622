"""Arrow text columns as flat UTF-8 byte arrays, with word splitting and chunking helpers."""

import ctypes
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tendermill.llm.arrays import (
    binary_array,
    hash_spans,
    lengths_to_offsets,
    chunk_by_size,
)

SPACE = 0x20

# Approximate number of text bytes that a task processes at a time, which bounds its memory usage.
CHUNK_BYTES = 1 << 20


class Texts(NamedTuple):
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from an Arrow string or binary column, treating nulls as empty strings."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        content = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(content, offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def lower_ascii(self) -> "Texts":
        is_upper = (self.data - np.uint8(ord("A"))) < 26
        return self._replace(data=self.data + is_upper * np.uint8(ord("a") - ord("A")))

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.offsets[:-1], self.lengths)

    def to_arrow(self) -> pa.BinaryArray:
        return binary_array(self.data, self.offsets)


class Words(NamedTuple):
    """Byte spans of the words in a batch of texts; ``offsets`` delimits each text's words."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (space, tab through carriage return)."""
    return (data != SPACE) & (data - np.uint8(0x09) > 0x0D - 0x09)


def find_words(texts: Texts, word_mask: np.ndarray) -> Words:
    """Find the maximal runs of bytes selected by ``word_mask`` within each text."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    last_positions = np.flatnonzero(word_mask & ~continues_word[1:])
    return Words(
        starts, last_positions + 1 - starts, np.searchsorted(starts, texts.offsets)
    )


def distinct(strings: Texts) -> tuple[Texts, np.ndarray]:
    """Dictionary-encode strings, returning the distinct values and each input's index into them."""
    encoded = strings.to_arrow().dictionary_encode()
    return Texts.of(encoded.dictionary), encoded.indices.to_numpy()


def distinct_words(texts: Texts) -> tuple[Texts, np.ndarray, np.ndarray]:
    """Split on whitespace and return distinct words, dictionary indices and per-text offsets."""
    word_mask = non_whitespace_mask(texts.data)
    words = find_words(texts, word_mask)
    return (
        *distinct(Texts(texts.data[word_mask], lengths_to_offsets(words.lengths))),
        words.offsets,
    )


def iter_text_chunks(
    column: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` bytes, counting a fixed overhead for every row."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy() + 64
    yield from (slice(start, end) for start, end in chunk_by_size(sizes, chunk_bytes))
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS, since a reused worker would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``chunk_bytes`` bytes of text in ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_chunks(batch[column], chunk_bytes)
    )
