"""Distributed connected components, for graphs that may not fit in a single task.

Edges are rewritten, preserving connectivity, until every node points directly at the smallest
node of its component. Each iteration first redirects every edge to its target's smallest target
(pointer jumping), which halves long chains. Each task then contracts its local edges into stars.
The number of edges never grows. Edges are partitioned by their larger endpoint, so the root of a
huge component is never a shuffle key.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.llm.batches import rebatch_by_group
from shortlist.llm.skew import skew_safe_left_join
from shortlist.sources.scratch import materialize

EDGES_PER_BATCH = 500_000


def connected_components(
    edges: DataFrame, links_at_once: int = EDGES_PER_BATCH
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node of its component.

    ``edges`` has two non-null long columns. Direction, duplicates and self-loops are ignored.
    A task contracts about ``links_at_once`` edges at a time. Every iteration is materialized, so
    losing an executor recomputes at most one.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_group(batches, ["node"], links_at_once):
            yield _build_star_edges(table["node"].to_numpy(), table["root"].to_numpy())

    pending = edges.toDF("node", "root")
    while True:
        stars = materialize(
            pending.mapInArrow(contract_edges, "node long, root long"), "stars"
        )
        unconverged = materialize(_find_unconverged_nodes(stars), "unsettled")
        if unconverged.isEmpty():
            return stars
        pending = (
            skew_safe_left_join(stars, unconverged.toDF("root", "onward"), "root")
            .select("node", F.coalesce("onward", "root").alias("root"))
            .repartition("node")
            .sortWithinPartitions("node")
        )


def _find_unconverged_nodes(stars: DataFrame) -> DataFrame:
    """Return the smallest root of each node that has multiple roots or is both leaf and root."""
    root_nodes = stars.select(
        F.col("root").alias("node"), F.lit(None).cast("long").alias("root")
    )
    return (
        stars.unionByName(root_nodes)
        .groupBy("node")
        .agg(F.min("root").alias("root"), F.count("*").alias("mentions"))
        .filter(F.col("root").isNotNull() & (F.col("mentions") > 1))
        .select("node", "root")
    )


def _build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return an edge from every non-root node to the smallest node of its local component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    is_leaf = nodes != nodes[parent]
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[parent[is_leaf]]})
