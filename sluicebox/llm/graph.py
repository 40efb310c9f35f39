"""Connected components by iterative graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, greatest, least, xxhash64

from sluicebox.operators.lookups import Lookup
from sluicebox.scratch import materialize

EDGE_SCHEMA = "a bigint, b bigint"


def label_connected_components(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, the connected component id of ``node_col`` in the graph defined by ``edges`` (a, b).

    Each iteration relabels every node with the minimum of itself and its neighbours, then drops self-loops. Nodes are
    compared by hash, which is collision-free on 64-bit integers and shrinks long chains geometrically. No task has to
    hold an entire component or all edges of one node.
    """
    edges = _simplify_edges(
        edges.select(xxhash64("a").alias("a"), xxhash64("b").alias("b"))
    )
    mappings = []
    while not edges.isEmpty():
        endpoints = edges.select(
            explode(array("a", "b")).alias("_node"), least("a", "b").alias("_leader")
        )
        mapping = Lookup(
            materialize(
                endpoints.groupBy("_node").agg(F.min("_leader").alias("_leader"))
            ),
            ["_node"],
        )
        edges = _simplify_edges(
            _relabel_nodes(
                mapping.steady(_relabel_nodes(edges, "a", mapping)), "b", mapping
            )
        )
        mappings.append(mapping)
    while len(mappings) > 1:
        later, earlier = mappings.pop(), mappings.pop()
        composed = _relabel_nodes(
            earlier.table.toDF("start", "end"), "end", later
        ).select("start", "end")
        mappings.append(
            Lookup(materialize(composed.toDF("_node", "_leader")), ["_node"])
        )
    df = df.withColumn(output_col, xxhash64(node_col))
    return _relabel_nodes(df, output_col, mappings[0]) if mappings else df


def to_star_edges(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.stack([a, b]), return_inverse=True)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
    is_leaf = parent != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[parent[is_leaf]], "b": nodes[is_leaf]})


def _simplify_edges(edges: DataFrame) -> DataFrame:
    def to_star_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            to_star_edges(batch["a"].to_numpy(), batch["b"].to_numpy())
            for batch in batches
        )

    undirected = edges.filter("a != b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(undirected.distinct().mapInArrow(to_star_batches, EDGE_SCHEMA))


def _relabel_nodes(df: DataFrame, node_col: str, mapping: Lookup) -> DataFrame:
    """Replace each node in ``node_col`` with its representative from ``mapping``. Unmapped nodes are unchanged."""
    joined = mapping.attach(df.withColumnRenamed(node_col, "_node"))
    return joined.withColumn(node_col, coalesce("_leader", "_node")).drop(
        "_node", "_leader"
    )
