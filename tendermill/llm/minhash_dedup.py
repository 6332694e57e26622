"""Near-duplicate detection with SuperMinHash, LSH banding, exact verification and union-find.

No step enumerates all pairs in a bucket. Identical shingle sets are deduplicated to one
representative, and each member of an LSH bucket is verified only against the member with the
smallest id. This resolves every bucket whose members end up in one component. Members of the other
buckets go through an exact similarity join, which skips boilerplate by matching candidates only on
their rarest shingles (prefix filtering).
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendermill.functions.union_find import find_component_roots
from tendermill.llm.arrays import (
    list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from tendermill.llm.steps import (
    partition_into_tiles,
    prefiltered_join,
    save,
    screened,
    bloom_rejected_rows,
    tile_sides,
    with_components,
)
from tendermill.llm.superminhash import band_keys, shingle_sets, compute_signatures
from tendermill.llm.texts import Texts, rechunk_batches
from tendermill.operators.components import connected_components
from tendermill.operators.reshape import named, explode_variants

# Approximate number of shingle sets per block in the exact similarity join.
SETS_PER_BLOCK = 256

# The first key identifies a shingle set; the second identifies a representative even if ids repeat.
_SET_KEY_COLUMNS = ["set_hash", "set_check", "n_shingles"]
_MEMBER_COLUMNS = ["doc_id", "set_hash"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    bands: int = 32,
    band_slots: int = 5,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Documents share an edge if the Jaccard similarity of their shingle sets is at least
    ``threshold``. Each component is identified by its smallest id, which is the document kept.
    Every edge is verified, and LSH misses one with probability below
    ``(1 - threshold ** band_slots) ** bands``: three in a million at the default threshold, and
    lower above it.

    Texts are not truncated. Rows with a null id, null text or no words match nothing. Duplicate
    rows are all returned, and rows with the same id share a component. Other columns are ignored,
    and empty input produces no rows.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("The threshold must be in (0, 1], and a shingle needs a word")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(
        *named(
            doc_id=F.col(id_column).cast("long"), text=F.col(text_column).cast("string")
        )
    )
    signatures = save(
        _compute_signatures(texts, shingle_words, bands, band_slots)
    ).frame
    valid_signatures = signatures.where(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    duplicates = save(_find_duplicate_sets(valid_signatures)).frame
    candidates = save(
        _bucket_members(valid_signatures.join(duplicates, _MEMBER_COLUMNS, "left_anti"))
    ).frame
    sets = save(
        _compute_shingles(screened(texts, "doc_id", candidates), shingle_words)
    ).frame

    edges = duplicates.select("doc_id", "first_id").union(
        _verify_candidates(candidates, sets, min_similarity)
    )
    components = connected_components(edges)
    unresolved_sets = prefiltered_join(
        sets,
        _filter_cross_component_candidates(candidates, components),
        _MEMBER_COLUMNS,
    )
    extra_edges = save(_find_exact_edges(save(unresolved_sets).frame, min_similarity))
    if extra_edges.rows:
        components = connected_components(components.union(extra_edges.frame))

    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    shingle_counts = signatures.select("doc_id", "n_shingles")
    return with_components(shingle_counts, "doc_id", components).withColumn(
        "kept", is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps, with all their columns.

    Rows are also deduplicated on id and text, treating nulls as equal. Other columns pass through
    regardless of their names, and empty input produces no rows. A Bloom filter avoids shuffling
    texts whose ids are definitely neither dropped nor duplicated.
    """
    groups = near_duplicate_groups(
        docs, id_column=id_column, text_column=text_column, **options
    )
    affected_ids = save(
        groups.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1")
    ).frame
    keyed = docs.select(*named(row=F.struct("*"), doc_id=F.col(id_column).cast("long")))
    dropped_ids = affected_ids.where(~F.col("kept")).hint("merge")
    retained = screened(keyed, "doc_id", affected_ids).join(
        dropped_ids, "doc_id", "left_anti"
    )
    deduplicated = retained.withColumn(
        "text", F.col(f"row.{text_column}")
    ).dropDuplicates(["doc_id", "text"])
    return (
        bloom_rejected_rows(keyed, "doc_id", affected_ids)
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _meets_jaccard_threshold(shared, size, other_size, least: Fraction):
    """Check Jaccard similarity >= ``least`` given intersection size ``shared``, on columns or arrays."""
    return shared * least.denominator >= (size + other_size - shared) * least.numerator


def _describe_sets(
    batch: pa.RecordBatch, shingles: np.ndarray, offsets: np.ndarray
) -> dict:
    set_hash = row_sums(shingles, offsets).view(np.int64)
    return {
        "doc_id": batch["doc_id"],
        "set_hash": set_hash,
        "n_shingles": np.diff(offsets),
    }


def _compute_signatures(
    texts: DataFrame, shingle_words: int, bands: int, band_slots: int
) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches, "text"):
            shingles, offsets = shingle_sets(Texts.of(batch["text"]), shingle_words)
            keys = band_keys(
                compute_signatures(shingles, offsets, bands * band_slots), bands
            )
            yield pa.record_batch(
                {
                    **_describe_sets(batch, shingles, offsets),
                    "set_check": row_sums(mix64(shingles), offsets).view(np.int64),
                    "buckets": list_array(
                        keys.view(np.int64).ravel(), np.arange(len(offsets)) * bands
                    ),
                }
            )

    schema = "doc_id long, set_hash long, n_shingles long, set_check long, buckets array<long>"
    return texts.mapInArrow(hash_batches, schema)


def _compute_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches, "text"):
            shingles, offsets = shingle_sets(Texts.of(batch["text"]), shingle_words)
            sets = list_array(shingles.view(np.int64), offsets)
            yield pa.record_batch(
                {**_describe_sets(batch, shingles, offsets), "shingles": sets}
            )

    schema = "doc_id long, set_hash long, n_shingles long, shingles array<long>"
    return texts.distinct().mapInArrow(shingle_batches, schema)


def _find_duplicate_sets(signatures: DataFrame) -> DataFrame:
    """Find documents whose shingle set is identical to that of a smaller id, ``first_id``."""
    id_ranges = signatures.groupBy(*_SET_KEY_COLUMNS).agg(
        *named(first_id=F.min("doc_id"), last_id=F.max("doc_id"))
    )
    duplicate_sets = save(id_ranges.where("first_id < last_id")).frame
    return (
        signatures.join(duplicate_sets, _SET_KEY_COLUMNS)
        .where("doc_id > first_id")
        .select(*_MEMBER_COLUMNS, "first_id")
    )


def _bucket_members(representatives: DataFrame) -> DataFrame:
    """Pair each member of a multi-document LSH bucket with the bucket's smallest id, ``hub_id``."""
    members = representatives.select(
        *_MEMBER_COLUMNS, F.explode("buckets").alias("bucket")
    )
    id_ranges = members.groupBy("bucket").agg(
        *named(hub_id=F.min("doc_id"), last_id=F.max("doc_id"))
    )
    hubs = save(id_ranges.where("hub_id < last_id").drop("last_id")).frame
    return (
        prefiltered_join(members, hubs, ["bucket"])
        .select(*_MEMBER_COLUMNS, "hub_id")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, least: Fraction
) -> DataFrame:
    """Return the member-to-hub edges whose exact Jaccard similarity meets the threshold."""
    hubs = sets.select(
        *named(
            hub_id=F.col("doc_id"),
            hub_size=F.col("n_shingles"),
            hub_set=F.col("shingles"),
        )
    )
    members = prefiltered_join(
        sets, candidates.where("doc_id != hub_id"), _MEMBER_COLUMNS
    )
    pairs = members.join(screened(hubs, "hub_id", candidates).hint("merge"), "hub_id")
    size = F.col("n_shingles")
    hub_size = F.col("hub_size")
    passes_size_filter = _meets_jaccard_threshold(
        F.least(size, hub_size), size, hub_size, least
    )
    intersection_size = F.when(
        passes_size_filter,
        F.size(F.array_intersect("shingles", "hub_set")).cast("long"),
    )
    overlaps = pairs.select(
        "doc_id",
        "hub_id",
        size,
        hub_size,
        explode_variants([{"shared": intersection_size}]),
    )
    verified = overlaps.where(
        _meets_jaccard_threshold(F.col("shared"), size, hub_size, least)
    )
    return verified.select("doc_id", "hub_id")


def _filter_cross_component_candidates(
    candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return candidates, with component ids, for hubs whose members span multiple components."""
    members = with_components(candidates, "doc_id", components)
    spans_components = (F.min("component_id") < F.max("component_id")).alias("spread")
    hubs = save(members.groupBy("hub_id").agg(spans_components).where("spread")).frame
    return save(
        members.join(hubs, "hub_id", "left_semi").drop("hub_id").distinct()
    ).frame


def _find_exact_edges(sets: DataFrame, least: Fraction) -> DataFrame:
    """Find enough edges to merge all components connected by a pair of similar sets."""
    prefixes = save(_prefix_shingles(sets, least)).frame
    matches = prefiltered_join(
        prefixes, save(_find_cross_component_shingles(prefixes)).frame, ["shingle"]
    )
    candidates = matches.where(
        _meets_jaccard_threshold(
            *map(F.col, ("remaining", "n_shingles", "least_size")), least
        )
    )
    # A cluster of similar texts matches on hundreds of shingles, but these map to a single group.
    # Members of the component used as the group key need not be compared with each other.
    is_other_component = (F.col("component_id") != F.col("group")).alias("is_home")
    members = save(
        candidates.select("group", *_MEMBER_COLUMNS, is_other_component).distinct()
    ).frame
    counts = named(homes=F.count_if("is_home"), guests=F.count_if(~F.col("is_home")))
    members_with_counts = members.join(
        save(members.groupBy("group").agg(*counts)).frame, "group"
    )
    tiles = partition_into_tiles(
        prefiltered_join(sets, members_with_counts, _MEMBER_COLUMNS),
        F.xxhash64(*_MEMBER_COLUMNS),
        SETS_PER_BLOCK,
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, least)

    return tiles.groupBy("group", "left", "right").applyInArrow(
        find_edges, "a long, b long"
    )


def _prefix_shingles(sets: DataFrame, least: Fraction) -> DataFrame:
    """Apply prefix filtering: keep shingles that could be the rarest one shared with a similar set.

    In ascending frequency order, the ``remaining`` shingles must be enough for the required overlap
    (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
    """
    exploded = sets.withColumn("shingle", F.explode("shingles")).drop("shingles")
    shared_shingles = save(exploded.groupBy("shingle").count().where("count > 1")).frame
    frequency_window = Window.partitionBy(*_MEMBER_COLUMNS).orderBy(
        F.desc("count"), "shingle"
    )
    remaining = F.row_number().over(frequency_window).cast("long")
    ranked = (
        exploded.join(shared_shingles, "shingle")
        .withColumn("remaining", remaining)
        .drop("count")
    )
    return ranked.where(
        _meets_jaccard_threshold(
            *map(F.col, ("remaining", "n_shingles", "remaining")), least
        )
    )


def _find_cross_component_shingles(prefixes: DataFrame) -> DataFrame:
    """Find shingles shared across components; ``group`` is the component with the most matches."""
    size_aggs = named(members=F.count("*"), least_size=F.min("n_shingles"))
    component_stats = prefixes.groupBy("shingle", "component_id").agg(*size_aggs)
    shingle_stats = component_stats.groupBy("shingle").agg(
        *named(
            components=F.count("*"),
            group=F.max(F.struct("members", "component_id"))["component_id"],
            least_size=F.min("least_size"),
        )
    )
    return shingle_stats.where("components > 1")


def _find_tile_edges(tile: pa.Table, least: Fraction) -> pa.Table:
    """Return a spanning forest of the components connected by similar sets in a tile's two blocks."""
    left, right = tile_sides(tile)
    sizes = tile["n_shingles"].to_numpy()
    offsets = lengths_to_offsets(sizes)
    component_ids, component_index = np.unique(
        tile["component_id"].to_numpy(), return_inverse=True
    )
    vocabulary, shingles = np.unique(
        pc.list_flatten(tile["shingles"]), return_inverse=True
    )
    right_shingles = shingles[concat_ranges(offsets[right], sizes[right])]
    right_offsets = lengths_to_offsets(sizes[right])

    in_left_set = np.zeros(len(vocabulary), np.int64)
    is_similar = np.zeros((len(left), len(right)), bool)
    for i, row in enumerate(left):
        left_shingles = shingles[offsets[row] : offsets[row + 1]]
        in_left_set[left_shingles] = 1
        intersection_sizes = row_sums(in_left_set[right_shingles], right_offsets)
        in_left_set[left_shingles] = 0
        is_similar[i] = _meets_jaccard_threshold(
            intersection_sizes, sizes[row], sizes[right], least
        )
    left_matches, right_matches = np.nonzero(is_similar)
    roots = find_component_roots(
        len(component_ids),
        component_index[left[left_matches]],
        component_index[right[right_matches]],
    )
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {"a": component_ids[non_roots], "b": component_ids[roots[non_roots]]}
    )
