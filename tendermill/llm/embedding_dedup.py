"""Find near-duplicate embeddings with an exact metric range join.

On the unit sphere, a minimum cosine similarity is equivalent to a maximum Euclidean distance.
Sampled pivots partition the sphere into Voronoi cells. Each vector is assigned to its nearest
pivot's cell (its home cell) and replicated to every cell that the triangle inequality cannot rule
out. The cells are then joined independently (Das Sarma, He and Chaudhuri, "ClusterJoin", 2014).
The choice of pivots affects performance but never the result.

If two vectors in different cells are within the distance threshold, the segment between them
crosses the cell boundary, so one of them lies within half the threshold of that boundary. Only
those vectors are replicated, which greatly reduces replication in high dimensions.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.functions.union_find import find_component_roots
from tendermill.llm.arrays import list_array, lengths_to_offsets
from tendermill.llm.steps import partition_into_tiles, save, tile_sides, with_components
from tendermill.operators.components import connected_components
from tendermill.operators.reshape import named

_MIN_PIVOTS = 32

# Added to the replication radius so that rounding errors cannot exclude a vector from a cell.
_ROUNDING_TOLERANCE = 1e-6

# Tasks compare vectors with pivots in chunks that can output about this many vector components.
_COMPONENTS_PER_RUN = 1 << 22

Pivots = dict[tuple[int, int], np.ndarray]


def embedding_groups(
    df: DataFrame,
    min_cosine: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
    cell_size: int = 1024,
    max_pivots: int = 4096,
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Returns one row per vector with ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their cosine similarity is at least ``min_cosine`` and, given a label
    column, their labels are equal. Each component is identified by its smallest id, which is the
    one kept. One pivot is sampled per ``cell_size`` vectors, up to ``max_pivots``; larger cells are
    joined in tiles.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros or
    contains a null or non-finite value. Vectors of different dimensions are never linked. Duplicate
    rows are all returned and linked to each other, and rows with the same id share a component.
    Other columns are ignored, and empty input returns no rows.
    """
    label = F.col(label_column) if label_column else F.lit(0)
    vector = F.col(vector_column).cast("array<double>")
    rows = df.select(
        *named(vec_id=F.col(id_column).cast("long"), label=label, vector=vector)
    )
    rows = rows.withColumn("point", F.when(_is_valid_vector(), _digest()))

    # Deduplicate identical vectors first, so any number of copies joins as a single point.
    aggs = named(first_id=F.min("vec_id"), copies=F.count("*"))
    points = save(
        rows.dropna(subset="point").groupBy("point", "label", "vector").agg(*aggs)
    )
    keyed = points.frame.withColumns(
        {"space": F.xxhash64("label"), "width": F.size("vector")}
    )
    pivots = _sample_pivots(
        keyed, min(max(points.rows // cell_size, _MIN_PIVOTS), max_pivots)
    )
    members = save(
        _partition_into_cells(keyed, pivots, math.sqrt(2 - 2 * min_cosine))
    ).frame
    matches = save(_join_cells(members, min_cosine, cell_size)).frame

    link_counts = matches.groupBy("point").agg(F.sum("links").alias("links"))
    n_links = (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    degrees = points.frame.join(link_counts, "point", "left").select(
        "point", "first_id", n_links
    )
    linked = save(
        rows.select("vec_id", "point").join(save(degrees).frame, "point", "left")
    ).frame
    edges = matches.select("first_id", "root_id").union(
        linked.select("vec_id", "first_id")
    )
    return with_components(linked, "vec_id", connected_components(edges)).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def _is_valid_vector() -> Column:
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("vector", lambda value: value != 0)
    return (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite
        & is_nonzero
    )


def _digest() -> Column:
    """Return a 128-bit hash of the label and vector."""
    halves = (F.hex(F.xxhash64(F.lit(seed), "label", "vector")) for seed in (0, 1))
    return F.unhex(F.concat(*(F.lpad(half, 16, "0") for half in halves)))


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors by powers of two, preserving cosines and avoiding overflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def _sample_pivots(points: DataFrame, count: int) -> Pivots:
    """Sample pivots, keyed by label hash and dimension. A label with no samples forms one cell."""
    samples = defaultdict(list)
    for row in points.orderBy("point").limit(count).collect():
        samples[row.space, row.width].append(np.array(row.vector))
    return {key: _l2_normalize(np.stack(vectors)) for key, vectors in samples.items()}


def assign_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's home cell and a cell membership mask that includes the home cell.

    For any two vectors within ``radius``, at least one is assigned to the other's home cell.
    """
    rows = np.arange(len(unit_vectors))
    sq_dists = np.maximum(2 - 2 * unit_vectors @ pivots.T, 0)
    home = sq_dists.argmin(axis=1)
    home_sq_dists = sq_dists[rows, home][:, None]
    pivot_dists = (
        np.sqrt(np.maximum(2 - 2 * pivots[home] @ pivots.T, 0)) + _ROUNDING_TOLERANCE
    )
    boundary_dists = (sq_dists - home_sq_dists) / (2 * pivot_dists)
    return home, boundary_dists <= radius / 2 + _ROUNDING_TOLERANCE


def _partition_into_cells(
    points: DataFrame, pivots: Pivots, radius: float
) -> DataFrame:
    """Return one row per point and assigned ``cell``.

    On the row for a point's ``home`` cell, ``earlier`` lists its lower-numbered assigned cells.
    """

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                batch.select(["space", "width"]).to_pandas().groupby(["space", "width"])
            )
            unassigned = np.ones(len(batch), bool)
            for key, rows in groups.indices.items():
                if key in pivots:
                    unassigned[rows] = False
                    yield from assign_group(batch.take(rows), pivots[key])
            default_home = np.zeros(unassigned.sum(), np.int64)
            yield explode_cells(
                batch.filter(unassigned),
                default_home,
                np.ones((len(default_home), 1), bool),
            )

    def assign_group(
        batch: pa.RecordBatch, group_pivots: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        chunk_size = max(_COMPONENTS_PER_RUN // group_pivots.size, 1)
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            yield explode_cells(
                chunk,
                *assign_cells(
                    _l2_normalize(_to_matrix(chunk["vector"])), group_pivots, radius
                )
            )

    def explode_cells(
        batch: pa.RecordBatch, home: np.ndarray, membership: np.ndarray
    ) -> pa.RecordBatch:
        row, cell = np.nonzero(membership)
        is_earlier = cell < home[row]
        counts = np.bincount(row[is_earlier], minlength=len(batch))[row] * (
            cell == home[row]
        )
        earlier = list_array(cell[is_earlier], lengths_to_offsets(counts))
        columns = [
            *batch.take(row).columns,
            pa.array(cell),
            pa.array(home[row]),
            earlier,
        ]
        return pa.record_batch(columns, schema.names)

    null_long = F.lit(None).cast("long")
    schema = points.select(
        "*", *named(cell=null_long, home=null_long, earlier=F.array(null_long))
    ).schema
    assigned = points.mapInArrow(assign_batches, schema).drop("space")
    return assigned.withColumn("is_home", F.col("cell") == F.col("home"))


def _shares_earlier_cell(
    tile: pa.Table, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return a mask of the tile's row pairs that are already counted in a lower-numbered cell."""
    homes, home_idx = np.unique(tile["home"].to_numpy(), return_inverse=True)
    earlier = tile["earlier"].combine_chunks()
    cell_idx = pc.index_in(earlier.flatten(), pa.array(homes)).fill_null(len(homes))
    membership = np.zeros((len(tile), len(homes) + 1), bool)
    membership[earlier.value_parent_indices().to_numpy(), cell_idx.to_numpy()] = True
    return membership[src, home_idx[dst]] | membership[dst, home_idx[src]]


def _join_cells(members: DataFrame, min_cosine: float, block_size: int) -> DataFrame:
    """Return each linked point's link count (``links``) and component ``root_id`` per tile.

    Pairs are aggregated within each task, so a dense cluster's output scales with its number of
    members rather than its number of pairs.
    """

    def join_tile(tile: pa.Table) -> pa.Table:
        left, right = tile_sides(tile)
        vectors = _rescale_vectors(_to_matrix(tile["vector"]))
        copies = tile["copies"].to_numpy()
        norms = np.linalg.norm(vectors, axis=1)
        cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        is_match = cosines >= min_cosine
        row, column = np.nonzero(
            np.triu(is_match, 1) if np.array_equal(left, right) else is_match
        )
        src, dst = left[row], right[column]
        is_new_pair = ~_shares_earlier_cell(tile, src, dst)
        src, dst = src[is_new_pair], dst[is_new_pair]
        links = np.zeros(len(tile), np.int64)
        np.add.at(links, src, copies[dst])
        np.add.at(links, dst, copies[src])
        roots = tile["first_id"].take(find_component_roots(len(tile), src, dst))
        result = tile.select(["point", "first_id"]).append_column("root_id", roots)
        return result.append_column("links", pa.array(links)).filter(links > 0)

    cell_keys = ["label", "width", "cell"]
    counts = named(homes=F.count_if("is_home"), guests=F.count_if(~F.col("is_home")))
    sizes = save(
        members.groupBy(*cell_keys).agg(*counts).where("homes + guests > 1")
    ).frame
    tiles = partition_into_tiles(
        members.join(sizes, cell_keys), F.xxhash64("point"), block_size
    )
    schema = "point binary, first_id long, root_id long, links long"
    return tiles.groupBy(*cell_keys, "left", "right").applyInArrow(join_tile, schema)
