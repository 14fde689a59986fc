"""Approximate nearest neighbour search by cosine similarity, using a k-means tree index.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. Exact neighbours are
computed for a bounded sample of the queries, and the number of leaves to probe is increased until
that sample reaches the target recall. Every query is then routed to the leaves it probes.

To handle skew, leaves are concatenated and split into evenly sized cells, so a large leaf spans
many cells and small leaves share one. Each cell's queries are also salted into blocks, which bounds
the size of every task.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from region_risk.llm.arrays import Batches, lengths_to_offsets, concat_ranges
from region_risk.llm.kmeans_tree import KMeansTree
from region_risk.llm.steps import stored_steps
from region_risk.llm.vectors import Vectors, to_unit_vectors
from region_risk.operators.ordering import get_top_n_per_group
from region_risk.sources.scratch import materialize

_PROBE_SCHEMA = "vec_id bigint, cell bigint, leaves array<int>"
_HIT_SCHEMA = "query_id bigint, vec_id bigint, leaf int, score double"
_HIT_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "leaf": pa.int32(),
        "score": pa.float64(),
    }
)
_MIN_SAMPLE_PER_LEAF = 8
_PROBE_GROWTH_FACTOR = 1.1


@dataclass(frozen=True)
class SearchConfig:
    """Parameters for nearest neighbour search.

    The tree is fitted on at most ``fit_rows`` vectors and targets about ``leaf_rows`` vectors per
    leaf, sample size permitting. ``recall`` is calibrated on at most ``calibration_queries``
    queries. A task compares up to about ``block_rows`` queries with as many vectors at a time.
    """

    k: int = 5
    recall: float = 0.97
    branching: int = 32
    leaf_rows: int = 64
    fit_rows: int = 65_536
    calibration_queries: int = 256
    block_rows: int = 2048
    seed: int = 42


@dataclass(frozen=True)
class _IndexLayout:
    """The k-means tree and the offset of each leaf when the vectors are ordered by leaf."""

    tree: KMeansTree
    leaf_bounds: np.ndarray
    search: SearchConfig

    def visited(self, query: np.ndarray, n_visits: int) -> np.ndarray:
        """Return the best ``n_visits`` non-empty leaves, or more if needed to exceed ``k`` rows."""
        leaves, n_rows = [], 0
        for leaf in self.tree.best_bins_first(query):
            if size := self.leaf_bounds[leaf + 1] - self.leaf_bounds[leaf]:
                leaves.append(leaf)
                n_rows += size
            if len(leaves) >= n_visits and n_rows > self.search.k:
                break
        return np.array(leaves, np.int32)


def nearest_neighbours(
    queries: DataFrame, embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. Both inputs need ``vec_id`` and
    ``embedding``; no other columns are read. A vector with the query's own id is excluded. The
    score is the cosine similarity in double precision. Ranks start at 1, and ties are broken by the
    smaller id. A query with fewer than ``k`` candidates returns all of them, and one with none
    returns no rows. See `Vectors.of` for how rows are filtered and deduplicated.
    """
    spark = embeddings.sparkSession
    with stored_steps(spark) as persist_result:
        vectors = Vectors.of(embeddings)
        query_vectors = Vectors.of(queries, dimension=vectors.dimension)
        if not query_vectors.count:
            return _rank_hits(spark.createDataFrame([], _HIT_SCHEMA), config.k).drop(
                "leaf"
            )
        indexed, layout = _build_index(vectors, config)
        n_visits = _calibrate_n_probes(
            query_vectors.sample(config.calibration_queries), indexed, layout
        )
        hits = _search_cells(query_vectors.rows, indexed, layout, n_visits)
        return persist_result(_rank_hits(hits, config.k).drop("leaf"))


def _build_index(
    vectors: Vectors, config: SearchConfig
) -> tuple[DataFrame, _IndexLayout]:
    sample = to_unit_vectors(vectors.sample(config.fit_rows)["embedding"])
    leaf_size = max(
        _MIN_SAMPLE_PER_LEAF, config.leaf_rows * len(sample) / vectors.count
    )
    tree = KMeansTree.fit(sample, config.branching, leaf_size, config.seed)

    def assign_leaf(embeddings: pa.Array) -> pa.Array:
        return pa.array(tree.leaf_of(to_unit_vectors(embeddings)))

    indexed = materialize(
        vectors.rows.withColumn("leaf", arrow_udf(assign_leaf, "int")("embedding"))
    )
    leaf_counts = indexed.groupBy("leaf").count().toArrow()
    sizes = np.zeros(len(tree.children), np.int64)
    sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
    return indexed, _IndexLayout(tree, lengths_to_offsets(sizes), config)


def _calibrate_n_probes(
    sample_queries: pa.Table, indexed: DataFrame, layout: _IndexLayout
) -> int:
    """Return the number of leaves to probe for the sample queries to reach the target recall."""
    k = layout.search.k
    ids = sample_queries["vec_id"].to_numpy()
    vectors = to_unit_vectors(sample_queries["embedding"])

    def brute_force_search(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            yield _top_k_neighbours(ids, vectors, batch, k)

    ground_truth = _rank_hits(
        indexed.mapInArrow(brute_force_search, _HIT_SCHEMA), k
    ).toArrow()
    true_leaves = ground_truth["leaf"].to_numpy()
    query_ids = ground_truth["query_id"].to_numpy()
    visits_needed = []
    for query_id, vector in zip(ids, vectors):
        leaf_order = layout.visited(vector, len(layout.leaf_bounds)).tolist()
        visits_needed += [
            leaf_order.index(leaf) + 1 for leaf in true_leaves[query_ids == query_id]
        ]

    n_visits = 1
    target_hits = layout.search.recall * len(visits_needed)
    while np.count_nonzero(np.less_equal(visits_needed, n_visits)) < target_hits:
        n_visits = math.ceil(n_visits * _PROBE_GROWTH_FACTOR)
    return n_visits


def _search_cells(
    queries: DataFrame, indexed: DataFrame, layout: _IndexLayout, n_visits: int
) -> DataFrame:
    """Return each query's top ``k`` vectors per cell, restricted to the leaves it probes."""
    k = layout.search.k
    block_rows = layout.search.block_rows
    bounds = layout.leaf_bounds
    leaves = {
        "leaf": np.arange(len(bounds) - 1),
        "begin": bounds[:-1],
        "size": np.diff(bounds),
    }
    # Safe to broadcast: the number of leaves is bounded by the sample size.
    with_bounds = indexed.join(
        broadcast(indexed.sparkSession.createDataFrame(pa.table(leaves))), "leaf"
    )
    position = col("begin") + pmod(xxhash64("vec_id"), col("size"))
    cells = with_bounds.select(
        *indexed.columns, floor(position / block_rows).alias("cell")
    )

    probes = materialize(
        queries.mapInArrow(partial(_route_queries, layout, n_visits), _PROBE_SCHEMA)
    )
    n_blocks = ceil(count("*") / block_rows).alias("n_blocks")
    block_counts = materialize(probes.groupBy("cell").agg(n_blocks))

    query_block = pmod(xxhash64("vec_id"), col("n_blocks"))
    all_blocks = explode(sequence(lit(0), col("n_blocks") - 1))
    candidates = (
        cells.join(block_counts, "cell")
        .withColumn("block", all_blocks)
        .drop("n_blocks")
    )
    salted_queries = (
        probes.join(block_counts, "cell")
        .withColumn("block", query_block)
        .drop("n_blocks")
    )
    salted_queries = salted_queries.join(queries, "vec_id")
    tiles = salted_queries.groupBy("cell", "block").cogroup(
        candidates.groupBy("cell", "block")
    )
    return tiles.applyInArrow(
        lambda left, right: _search_tile(left, right, k), _HIT_SCHEMA
    )


def _route_queries(layout: _IndexLayout, n_visits: int, batches: Batches) -> Batches:
    """Yield one row per query and cell to search, listing the probed leaves in that cell."""
    bounds = layout.leaf_bounds
    block_rows = layout.search.block_rows
    for batch in filter(len, batches):
        for query_id, query in zip(
            batch["vec_id"], to_unit_vectors(batch["embedding"])
        ):
            leaves = np.sort(layout.visited(query, n_visits))
            first_cell = bounds[leaves] // block_rows
            n_cells = (bounds[leaves + 1] - 1) // block_rows - first_cell + 1
            cells, n_leaves = np.unique(
                concat_ranges(first_cell, n_cells), return_counts=True
            )
            cell_leaves = pa.ListArray.from_arrays(
                lengths_to_offsets(n_leaves), np.repeat(leaves, n_cells)
            )
            ids = pa.repeat(query_id, len(cells))
            yield pa.record_batch({"vec_id": ids, "cell": cells, "leaves": cell_leaves})


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(candidates):
        return _HIT_ARROW_SCHEMA.empty_table()
    leaves, leaf_idx = np.unique(candidates["leaf"].to_numpy(), return_inverse=True)
    leaf_lists = queries["leaves"].combine_chunks()
    probed_leaves = leaf_lists.flatten().to_numpy()
    query_idx = pc.list_parent_indices(leaf_lists).to_numpy()
    in_tile = np.isin(probed_leaves, leaves)
    probe_mask = np.zeros((len(queries), len(leaves)), bool)
    probe_mask[query_idx[in_tile], np.searchsorted(leaves, probed_leaves[in_tile])] = (
        True
    )
    ids = queries["vec_id"].to_numpy()
    vectors = to_unit_vectors(queries["embedding"])
    return pa.Table.from_batches(
        [_top_k_neighbours(ids, vectors, candidates, k, probe_mask[:, leaf_idx])]
    )


def _top_k_neighbours(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidates: pa.Table | pa.RecordBatch,
    k: int,
    is_eligible: np.ndarray | bool = True,
) -> pa.RecordBatch:
    """Return the ``k`` nearest eligible candidates for each query."""
    ids = candidates["vec_id"].to_numpy()
    vectors = to_unit_vectors(candidates["embedding"])
    id_order = np.argsort(ids)
    # Deduplicate so that identical vectors tie exactly, which a matrix product does not guarantee.
    unique_vectors, inverse_idx = np.unique(vectors, axis=0, return_inverse=True)
    scores = (queries @ unique_vectors.T)[:, inverse_idx[id_order]]
    scores[~(is_eligible & (query_ids[:, None] != ids))[:, id_order]] = -np.inf

    query_range = np.arange(len(queries))
    hit_pairs = []
    for _ in range(min(k, len(ids))):
        best = scores.argmax(axis=1)
        is_valid = np.isfinite(scores[query_range, best])
        hit_pairs.append(np.stack([query_range, id_order[best]])[:, is_valid])
        scores[query_range, best] = -np.inf
    query_idx, candidate_idx = np.concatenate(hit_pairs, axis=1)
    cosines = (queries[query_idx] * vectors[candidate_idx]).sum(axis=1).clip(-1, 1)
    leaves = candidates["leaf"].to_numpy()[candidate_idx]
    return pa.record_batch(
        [query_ids[query_idx], ids[candidate_idx], leaves, cosines],
        schema=_HIT_ARROW_SCHEMA,
    )


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    top_hits = get_top_n_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return top_hits.select(
        "query_id", col("list_rank").alias("rank"), "vec_id", "score", "leaf"
    )
