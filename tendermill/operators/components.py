"""Connected components of members that are linked directly or transitively by shared values.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each iteration merges every node into the minimum of itself and its neighbours.
Under a pseudo-random ordering the graph shrinks by a constant factor, so the iteration count is
logarithmic even for one long chain. Alternate iterations use the natural node ordering, which
collapses a star of any size centred on its minimum node in one step. Converged components add no
cost to later iterations.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.functions.union_find import find_component_roots
from tendermill.operators.joins import join_lookup_table
from tendermill.operators.reshape import named, explode_variants
from tendermill.sources.scratch import materialize

# Approximate edge count per union-find batch. Contraction runs until at most this many remain.
EDGES_PER_UNION = 200_000


def linked_groups(
    pairs_df: DataFrame, member_column: str, link_column: str
) -> DataFrame:
    """Return each member that shares a link with another member, with its ``group`` label.

    The label is the group's minimum member. Null members and links are ignored.
    """
    edges_df = _edges_to_hubs(
        pairs_df.select(member_column, link_column).dropna(), member_column, link_column
    )
    return connected_components(edges_df).toDF(member_column, "group")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``.

    The label is the minimum reachable node. Self-loops and edges with a null endpoint are ignored.
    """
    valid_edges_df = edges_df.toDF("a", "b").where(F.col("a") != F.col("b"))
    remaining = materialize(_compress_paths(valid_edges_df))
    mappings = []
    while remaining.rows > EDGES_PER_UNION:
        mappings.append(
            materialize(_merge_targets(remaining.frame, len(mappings))).frame
        )
        remaining = materialize(
            _compress_paths(_contract_edges(remaining.frame, mappings[-1]))
        )

    labels_df = materialize(
        _local_star_edges(remaining.frame.coalesce(1)).toDF("node", "target")
    ).frame
    if mappings:
        for mapping_df in reversed(mappings):
            labels_df = materialize(
                _relabel_nodes(mapping_df, "target", labels_df)
            ).frame
        min_nodes_df = materialize(
            labels_df.groupBy("target").agg(F.min("node").alias("least"))
        ).frame
        labels_df = materialize(_relabel_nodes(labels_df, "target", min_nodes_df)).frame
    return labels_df.toDF("node", "component")


def _edges_to_hubs(
    pairs_df: DataFrame, member_column: str, link_column: str
) -> DataFrame:
    """Connect each link's members to its minimum member, giving O(n) edges instead of all pairs."""
    hubs_df = pairs_df.groupBy(link_column).agg(
        *named(b=F.min(member_column), greatest=F.max(member_column))
    )
    shared_links_df = materialize(
        hubs_df.where(F.col("b") < F.col("greatest")).drop("greatest")
    ).frame
    edges_df = join_lookup_table(
        pairs_df, shared_links_df, [link_column], "inner"
    ).select(F.col(member_column).alias("a"), "b")
    return edges_df.where(F.col("a") != F.col("b")).distinct()


def _compress_paths(edges_df: DataFrame) -> DataFrame:
    """Shorten paths while preserving components. Like a map-side combiner, it needs no shuffle."""
    return _local_star_edges(edges_df).where(F.col("a") != F.col("b"))


def _local_star_edges(edges_df: DataFrame) -> DataFrame:
    """Return an edge from each node to the minimum node reachable within its batch of edges."""
    batch_size = EDGES_PER_UNION

    def run_union_find(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        left, right = pa.Table.from_batches(buffer).columns
        nodes = pa.chunked_array(left.chunks + right.chunks).unique().sort()
        endpoint_indices = (
            pc.index_in(endpoints, nodes).to_numpy() for endpoints in (left, right)
        )
        roots = nodes.take(find_component_roots(len(nodes), *endpoint_indices))
        return pa.record_batch([nodes, roots], schema=buffer[0].schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= batch_size:
                yield run_union_find(buffer)
                buffer = []
        if buffer:
            yield run_union_find(buffer)

    return edges_df.mapInArrow(process_partition, edges_df.schema)


def _merge_targets(edges_df: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` to the ``target`` it merges into."""

    def build_sort_key(endpoint: str) -> Column:
        order = F.xxhash64(F.lit(iteration), endpoint) if iteration % 2 else F.lit(0)
        return F.struct(*named(order=order, id=F.col(endpoint)))

    min_endpoint = F.least(build_sort_key("a"), build_sort_key("b"))
    endpoints_df = edges_df.select(
        explode_variants(
            {"node": F.col(endpoint), "best": min_endpoint} for endpoint in "ab"
        )
    )
    return endpoints_df.groupBy("node").agg(F.min("best")["id"].alias("target"))


def _relabel_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace the nodes in a column with their merge targets. Unmapped nodes are unchanged."""
    joined_df = join_lookup_table(df, mapping_df.toDF(column, "_target"), [column])
    return joined_df.withColumn(column, F.coalesce("_target", column)).select(
        *df.columns
    )


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    relabelled_df = _relabel_nodes(
        _relabel_nodes(edges_df, "a", mapping_df), "b", mapping_df
    )
    non_loop_df = relabelled_df.where(F.col("a") != F.col("b"))
    return non_loop_df.select(
        *named(a=F.greatest("a", "b"), b=F.least("a", "b"))
    ).distinct()
