"""Connected components of a graph represented as an edge list."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, pmod, xxhash64

from region_risk.llm.arrays import Batches
from region_risk.llm.steps import materialize_and_count
from region_risk.sources.scratch import materialize_with_figures

EDGE_SCHEMA = "item bigint, component bigint"


def connected_components(
    links: DataFrame, links_per_block: int = 1_000_000
) -> DataFrame:
    """Return each ``item`` connected to a smaller one, with the smallest as ``component``.

    ``links`` is a materialized edge list with those two columns as endpoints, in either order.

    Each iteration partitions the edges into blocks of bounded size, contracts each block into stars
    rooted at the smallest items, and then applies pointer jumping. The edge count never grows, and
    path lengths at least halve. Edges are partitioned by their larger endpoint, so the root of a
    very large component is spread across all blocks.
    """
    n_edges = links.count()
    while True:
        n_blocks = max(1, math.ceil(n_edges / links_per_block))
        local_stars = links.select("item", "component").mapInArrow(
            _to_star_edge_batches, EDGE_SCHEMA
        )
        blocks = local_stars.groupBy(pmod(xxhash64("item"), lit(n_blocks)))
        stars, n_star_edges = materialize_and_count(
            blocks.applyInArrow(_to_star_edges, EDGE_SCHEMA)
        )
        if n_blocks == 1:
            return stars

        min_parents = stars.groupBy("item").agg(F.min("component").alias("further"))
        targets, n_items = materialize_and_count(
            min_parents.withColumnRenamed("item", "component")
        )
        jumped = materialize_with_figures(
            stars.join(targets, "component", "left"), n_jumps=count("further")
        )
        if n_items == n_star_edges and jumped.figures["n_jumps"] == 0:
            return stars
        links = jumped.rows.select(
            "item", coalesce("further", "component").alias("component")
        )
        n_edges = n_star_edges


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node of a zero-indexed, in-memory graph with its component's smallest node."""
    parent = np.arange(n_nodes)
    while (is_unmerged := parent[left] != parent[right]).any():
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent


def _to_star_edges(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate(
        [links["item"].to_numpy(), links["component"].to_numpy()]
    )
    items, node_indices = np.unique(endpoints, return_inverse=True)
    roots = items[local_connected_components(len(items), *np.split(node_indices, 2))]
    return pa.table({"item": items, "component": roots}).filter(items != roots)


def _to_star_edge_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield from _to_star_edges(pa.Table.from_batches([batch])).to_batches()
