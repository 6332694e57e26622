"""SentencePiece sampling for subword regularisation (Kudo, 2018), and the matching decoder.

The lattice of a text has an edge for every vocabulary piece that occurs in it. Forward filtering
sums the weights of all segmentations of each prefix; backward sampling then draws pieces from last
to first, which gives an exact sample over all segmentations. Each random draw is a hash of the
row's key and the byte position in its text, so results are stable across partitionings and retries.

No piece spans two words, so the lattice decomposes into one small lattice per word, and forward
filtering runs once per distinct word in a batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tendermill.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
)
from tendermill.llm.steps import columns_except
from tendermill.llm.texts import CHUNK_BYTES, SPACE, Texts, rechunk_batches, distinct
from tendermill.operators.reshape import named

# The symbol that represents a space in a SentencePiece vocabulary.
_SPACE_MARKER = "▁"

# Longer words are split after about this many bytes, which bounds the number of lattice passes.
MAX_WORD_LENGTH = 1024


@dataclass(frozen=True)
class PieceModel:
    """An array-backed vocabulary: each id's bytes and log-probability, and a byte-level trie.

    Bit ``node * 256 + byte`` of ``branches`` is set if the trie has that branch, and the n-th set
    bit leads to node n. ``node_pieces`` maps each node to its piece id, or -1 if it has none.
    """

    spellings: Texts
    log_probabilities: np.ndarray
    byte_ids: np.ndarray
    branches: np.ndarray
    node_pieces: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> "PieceModel":
        """Load a SentencePiece model, which must have byte fallback enabled.

        Unigram scores are already log-probabilities. BPE scores are merge ranks, which are
        converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=model_file)
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(model.is_byte(byte_ids.tolist())):
            raise ValueError("Lossless encoding needs a model with byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            n
            for n in range(model.get_piece_size())
            if not any(check(n) for check in special_checks)
        ]
        piece_to_id = {
            model.id_to_piece(n).replace(_SPACE_MARKER, " ").encode(): n
            for n in normal_ids
        }

        scores = np.array(model.get_score(normal_ids))
        if np.array_equal(scores, scores.round()):
            zipf = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(zipf / zipf.sum())
        log_probabilities = np.full(model.get_piece_size(), scores.min())
        log_probabilities[normal_ids] = scores

        id_to_piece = {n: piece for piece, n in piece_to_id.items()}
        id_to_piece |= {n: bytes([byte]) for byte, n in enumerate(byte_ids.tolist())}
        piece_bytes = Texts.of(
            pa.array([id_to_piece.get(n, b"") for n in range(len(log_probabilities))])
        )
        return cls(piece_bytes, log_probabilities, byte_ids, *_build_trie(piece_to_id))


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    alpha: float = 0.5,
    seed: int = 0,
    key_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace each text with piece ``ids``, sampled in proportion to ``probability ** alpha``.

    The result is deterministic for a given key, seed and text, so duplicate rows get the same ids;
    use a new seed for each epoch. The full text is encoded without normalisation, after the usual
    leading space, and out-of-vocabulary characters fall back to byte pieces. Null text returns null
    and empty text returns no ids. Null keys are hashed like any other key, an existing ``ids``
    column is replaced, and empty input returns an empty DataFrame.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches, "text"):
            seeds = batch["seed"].to_numpy().view(np.uint64)
            ids, offsets = sample_ids(model, Texts.of(batch["text"]), seeds, alpha)
            id_lists = pa.ListArray.from_arrays(
                offsets, ids, mask=batch["text"].is_null()
            )
            yield pa.record_batch({"row": batch["row"], "ids": id_lists})

    row = F.struct(*columns_except(docs, text_column, "ids")).alias("row")
    seeds = F.xxhash64(F.lit(seed), F.col(key_column).cast("string")).alias("seed")
    input_df = docs.select(row, seeds, F.col(text_column).cast("string").alias("text"))
    schema = docs.select(row, F.lit(None).cast("array<int>").alias("ids")).schema
    return input_df.mapInArrow(encode_batches, schema).select("row.*", "ids")


def decode_pieces(
    encoded_df: DataFrame,
    model: PieceModel,
    ids_column: str = "ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode piece ids losslessly to the original text, adding or replacing ``text_column``.

    Control, unknown and null ids are skipped, and a null list decodes to null.
    """
    piece_bytes = model.spellings

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            id_counts = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for start, end in chunk_by_size(id_counts + 1, CHUNK_BYTES // 8):
                id_lists = batch["ids"][start:end]
                texts = _decode_ids(
                    piece_bytes, id_lists.flatten(), id_counts[start:end]
                )
                texts = pc.if_else(id_lists.is_valid(), texts, None)
                yield batch[start:end].append_column("text", texts)

    row = F.struct(*columns_except(encoded_df, ids_column, text_column))
    input_df = encoded_df.select(*named(row=row, ids=F.col(ids_column)))
    decoded_df = input_df.mapInArrow(
        decode_batches, input_df.withColumn("text", F.expr("binary(null)")).schema
    )
    text = F.make_valid_utf8(F.col("text").cast("string"))
    return decoded_df.select(
        "row.*", F.col("ids").alias(ids_column), text.alias(text_column)
    )


def _decode_ids(
    piece_bytes: Texts, flat_ids: pa.Array, id_counts: np.ndarray
) -> pa.BinaryArray:
    ids = flat_ids.fill_null(-1).to_numpy()
    in_vocab = (ids >= 0) & (ids < len(piece_bytes.offsets) - 1)
    lengths = piece_bytes.lengths.take(ids, mode="clip") * in_vocab
    data = piece_bytes.data.take(
        concat_ranges(piece_bytes.offsets.take(ids, mode="clip"), lengths)
    )
    offsets = lengths_to_offsets(lengths)[lengths_to_offsets(id_counts)]
    starts = offsets[:-1][np.diff(offsets) > 0]
    leading_spaces = starts[data[starts] == SPACE]
    stripped = np.delete(data, leading_spaces)
    return binary_array(stripped, offsets - np.searchsorted(leading_spaces, offsets))


def _build_trie(piece_to_id: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    prefixes = {
        piece[:length] for piece in piece_to_id for length in range(1, len(piece) + 1)
    }
    sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
    prefix_to_node = {
        prefix: node for node, prefix in enumerate([b"", *sorted_prefixes])
    }
    bits = np.zeros(len(prefix_to_node) * 256, bool)
    bits[
        [prefix_to_node[prefix[:-1]] * 256 + prefix[-1] for prefix in sorted_prefixes]
    ] = True
    node_pieces = np.array(
        [piece_to_id.get(prefix, -1) for prefix in prefix_to_node], np.int32
    )
    return np.packbits(bits, bitorder="little").view("<u8"), node_pieces


def _iter_lattice_edges(
    model: PieceModel, words: Texts
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield lattice edges as (end positions, piece ids), walking the trie from every character."""
    char_starts = np.flatnonzero(words.data & 0xC0 != 0x80)
    is_word_end = np.zeros(len(words.data) + 1, bool)
    is_word_end[words.offsets] = True
    char_lengths = np.zeros(len(words.data), np.int16)
    char_lengths[char_starts] = np.diff(char_starts, append=len(words.data))
    needs_fallback = np.ones(len(words.data), bool)

    rank_offsets = lengths_to_offsets(np.bitwise_count(model.branches))
    ends = char_starts
    nodes = np.zeros(len(char_starts), np.int64)
    depth = 0
    while len(ends):
        byte = words.data.take(ends)
        bitmap_index = nodes * 4 + (byte >> 6)
        prefix_bits = model.branches.take(bitmap_index) << (63 - (byte & 63))
        matched = np.flatnonzero(prefix_bits >= 1 << 63)
        nodes = (rank_offsets.take(bitmap_index) + np.bitwise_count(prefix_bits)).take(
            matched
        )
        ends, depth = ends.take(matched) + 1, depth + 1
        pieces = model.node_pieces.take(nodes)
        terminal_indices = np.flatnonzero(pieces >= 0)
        piece_ends = ends.take(terminal_indices)
        yield piece_ends, pieces.take(terminal_indices)
        single_char_ends = piece_ends[char_lengths.take(piece_ends - depth) == depth]
        needs_fallback[single_char_ends[:, None] - 1 - np.arange(depth)] = False
        active = np.flatnonzero(~is_word_end.take(ends))
        ends = ends.take(active)
        nodes = nodes.take(active)
    fallback_positions = np.flatnonzero(needs_fallback)
    yield fallback_positions + 1, model.byte_ids[words.data[fallback_positions]].astype(
        np.int32
    )


@dataclass(frozen=True)
class _Lattice:
    """Edges grouped by end position; ``first_edges`` indexes the first edge of each group.

    ``limits`` holds the cumulative sampling probabilities within each group, scaled to 2 ** 32.
    """

    first_edges: np.ndarray
    pieces: np.ndarray
    limits: np.ndarray


def _filter_forward(model: PieceModel, words: Texts, alpha: float) -> _Lattice:
    ends, pieces = (
        np.concatenate(part) for part in zip(*_iter_lattice_edges(model, words))
    )
    node_depths = np.append(0, concat_ranges(1, words.lengths))
    # Bit-pack the edges so that one sort orders them by depth in the word, then by end position.
    packed = np.sort(node_depths.take(ends) << 48 | ends << 24 | pieces)
    edge_depths = packed >> 48
    ends = packed >> 24 & 0xFFFFFF
    pieces = packed & 0xFFFFFF
    piece_lengths = model.spellings.lengths.take(pieces)
    # Word-initial edges start from position 0, whose log weight stays 0.
    starts = (ends - piece_lengths) * (piece_lengths < edge_depths)
    log_weights = alpha * model.log_probabilities[pieces]

    forward_scores = np.zeros(len(node_depths))
    limits = np.empty(len(ends), np.uint64)
    first_edges = np.zeros(len(node_depths), np.int64)
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(edge_depths)), len(edge_depths)]
    ):
        is_group_start = run_start_mask(ends[start:end])
        group_starts = np.flatnonzero(is_group_start)
        group_ids = np.cumsum(is_group_start) - 1
        path_scores = forward_scores[starts[start:end]] + log_weights[start:end]
        max_scores = np.maximum.reduceat(path_scores, group_starts)
        weights = np.exp(path_scores - max_scores[group_ids])
        sums = np.add.reduceat(weights, group_starts)
        positions = ends[start + group_starts]
        forward_scores[positions], first_edges[positions] = (
            max_scores + np.log(sums),
            start + group_starts,
        )
        # Integer sums are exact, so a word's limits do not depend on the rest of the batch.
        cumulative = lengths_to_offsets(
            np.ceil(weights / sums[group_ids] * 2.0**32).astype(np.int64)
        )
        limits[start:end] = cumulative[1:] - cumulative[group_starts][group_ids]
    return _Lattice(first_edges, pieces, limits)


def _word_bounds(texts: Texts) -> np.ndarray:
    """Return split offsets: before each run of spaces, at text boundaries and in overlong words."""
    is_space = texts.data == SPACE
    is_boundary = np.zeros(len(is_space) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[texts.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    split_counts = (np.diff(bounds) - 1) // MAX_WORD_LENGTH
    split_points = (
        np.repeat(bounds[:-1], split_counts)
        + concat_ranges(1, split_counts) * MAX_WORD_LENGTH
    )
    for _ in range(3):
        split_points -= texts.data[split_points] & 0xC0 == 0x80
    is_boundary[split_points] = True
    return np.flatnonzero(is_boundary)


def sample_ids(
    model: PieceModel, texts: Texts, seeds: np.ndarray, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a segmentation of each text and return the flat piece ids and per-text offsets."""
    text_starts = texts.offsets[:-1][texts.lengths > 0]
    offsets = texts.offsets + np.searchsorted(text_starts, texts.offsets)
    data = np.insert(texts.data, text_starts, SPACE)
    bounds = _word_bounds(Texts(data, offsets))
    word_counts = np.diff(np.searchsorted(bounds, offsets))
    streams = np.repeat(
        mix64(seeds) - offsets[:-1].astype(np.uint64) * GOLDEN_GAMMA, word_counts
    )
    # Each sampled id is stored at the position of its piece's last byte.
    sampled_ids = np.full(len(data), -1, np.int32)
    for start, end in chunk_by_size(np.diff(bounds), 2 * CHUNK_BYTES):
        words, word_indices = distinct(Texts(data, bounds[start : end + 1]))
        lattice = _filter_forward(model, words, alpha)
        piece_lengths = model.spellings.lengths
        node = words.offsets[word_indices + 1]
        pos = bounds[start + 1 : end + 1]
        stop = bounds[start:end]
        stream = streams[start:end]
        while len(node):
            draws = mix64(stream + pos.astype(np.uint64) * GOLDEN_GAMMA) >> 32
            edge = lattice.first_edges[node]
            pending = np.flatnonzero(draws >= lattice.limits[edge])
            while len(pending):
                edge[pending] += 1
                pending = pending[draws[pending] >= lattice.limits[edge[pending]]]
            sampled_ids[pos - 1] = pieces = lattice.pieces[edge]
            node = node - piece_lengths[pieces]
            pos = pos - piece_lengths[pieces]
            active = np.flatnonzero(pos > stop)
            node = node[active]
            pos = pos[active]
            stop = stop[active]
            stream = stream[active]
    last_positions = np.flatnonzero(sampled_ids >= 0)
    return sampled_ids[last_positions], np.searchsorted(last_positions, offsets)
