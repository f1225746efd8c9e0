"""Connected components by randomized graph contraction.

In each iteration, every task finds the local components of its partition of the edges and picks a
root vertex for each, using a hash that is reseeded every iteration. Roots whose components share a
vertex are then linked to form the next iteration's graph. That graph never has more edges and on
average has at most three quarters of the vertices, so even a long path takes O(log n) iterations.
See Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.scratch import Scratch

# Limit on the number of edges a task buffers in memory.
_CHUNK_EDGES = 2_000_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_vertices: int
) -> np.ndarray:
    """Return the smallest vertex index in each vertex's connected component."""
    roots = np.arange(num_vertices)
    while src.size:
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def _label_components(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each vertex in the edge batches to the vertex with the lowest hash in its component."""
    edges = pa.Table.from_batches(batches)
    endpoints = pa.concat_arrays(edges["a"].chunks + edges["b"].chunks)
    hashes = np.concatenate([edges["a_draw"].to_numpy(), edges["b_draw"].to_numpy()])
    hash_order = np.argsort(hashes, kind="stable")
    encoded = endpoints.take(hash_order).dictionary_encode()
    vertex_ids = np.empty(len(endpoints), dtype=np.int64)
    vertex_ids[hash_order] = encoded.indices.to_numpy()
    vertices = encoded.dictionary
    roots = find_component_roots(*np.split(vertex_ids, 2), len(vertices))
    yield pa.record_batch({"vertex": vertices, "root": vertices.take(roots)})


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunk, num_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        num_edges += batch.num_rows
        if num_edges >= _CHUNK_EDGES:
            yield from _label_components(chunk)
            chunk, num_edges = [], 0
    if num_edges:
        yield from _label_components(chunk)


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Return the local `root` of each `vertex` per chunk, with its smallest root as `parent`.

    Edges are partitioned by the larger endpoint hash, and the rebalance hint splits partitions
    skewed by high-degree vertices. Sorting keeps the chunks deterministic when a task is retried
    after an executor is lost.
    """
    a_hash, b_hash = (F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b"))
    return (
        edges.withColumns({"a_draw": a_hash, "b_draw": b_hash})
        .withColumn("higher", F.greatest("a_draw", "b_draw"))
        .hint("rebalance", "higher")
        .sortWithinPartitions("higher", "a", "b")
        .mapInArrow(_find_local_components, "vertex string, root string")
        .withColumn("parent", F.min("root").over(Window.partitionBy("vertex")))
    )


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each `vertex` of an undirected graph with its `component`, identified by a member.

    `edges` must have two non-null string columns. Represent isolated vertices as self-loops.
    """
    edges = edges.toDF("a", "b")
    parent_mappings = []
    while not parent_mappings or not edges.isEmpty():
        contracted = scratch.save(_contract_edges(edges, len(parent_mappings)))
        is_parent = F.col("root") == F.col("parent")
        parent_mappings.append(
            contracted.filter(is_parent).select("vertex", "parent").distinct()
        )
        edges = (
            contracted.filter(~is_parent)
            .select("root", "parent")
            .distinct()
            .toDF("a", "b")
        )

    labels = parent_mappings.pop().toDF("vertex", "component")
    for parents in reversed(parent_mappings):
        # Materialize both sides of the join so that Spark can split skewed `parent` keys.
        parent_labels = scratch.save(labels).toDF("parent", "component")
        labels = (
            scratch.save(parents)
            .join(parent_labels, "parent", "left")
            .select("vertex", F.coalesce("component", "parent").alias("component"))
        )
    return labels
