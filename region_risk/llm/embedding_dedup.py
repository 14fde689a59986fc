"""Near-duplicate embedding detection by binary-code retrieval and exact cosine reranking.

Identical vectors are deduplicated first. Each distinct vector is inserted into every hash table
using only its code. Only entries with a candidate within the Hamming radius are joined back to
their vectors and compared by cosine similarity.

Pairs are never materialized. An oversized bucket is split into blocks, and each tile (a pair of
blocks) emits only a count and one edge per vector. A pair belongs to the first table in which its
keys match, so it is counted once.

Vectors within half the threshold angle of a centroid are all linked to each other. The clique
around each dense centroid is counted rather than compared pairwise, which keeps very large clusters
of near duplicates cheap.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from region_risk.llm.arrays import (
    Batches,
    matrix_to_list_array,
    list_array_to_matrix,
    rebatch_by_group,
)
from region_risk.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    local_connected_components,
)
from region_risk.llm.quantisation import MAX_KEY_BITS, Quantiser
from region_risk.llm.steps import materialize_and_count, stored_steps
from region_risk.llm.vectors import Vectors, l2_normalize, to_unit_vectors
from region_risk.sources.scratch import materialize

_BUCKET_KEYS = ["label", "table", "key"]
_TILE_KEYS = [*_BUCKET_KEYS, "low_block", "high_block"]
_MIN_KEY_BITS = 8
_ROWS_PER_CHUNK = 64
# Number of sample vectors tried as dense-cluster seeds, and the minimum size of such a cluster.
_CLIQUE_SEEDS, _MIN_CLIQUE = 512, 16
_NO_CLIQUE = -1


@dataclass(frozen=True)
class EmbeddingDedupConfig:
    """Similarity threshold and search parameters for embedding deduplication.

    Pairs at exactly ``min_cosine`` are found with a probability of about ``recall``, and closer
    pairs more reliably. The quantizer is fitted on at most ``fit_rows`` vectors, with keys sized to
    target ``bucket_rows`` vectors per bucket. Oversized buckets are split into blocks of about
    ``block_rows``.
    """

    min_cosine: float = 0.93
    recall: float = 0.999
    fit_rows: int = 8192
    bucket_rows: int = 32
    block_rows: int = 1024
    seed: int = 42


def find_near_duplicate_embeddings(
    embeddings: DataFrame, config: EmbeddingDedupConfig = EmbeddingDedupConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Retrieved pairs with the same non-null ``label`` are linked if their double-precision cosine
    similarity is at least ``min_cosine``. ``n_links`` is a vector's number of direct neighbors. A
    component is identified by its smallest id, and only that vector is kept.

    Rows excluded by `Vectors.of` and rows without a label have no links and are kept; a row without
    an id has a null component. Rows that share an id count once and all get the same result. Other
    columns are not read, and empty input produces empty output.
    """
    spark = embeddings.sparkSession
    with stored_steps(spark) as persist_result:
        vectors = Vectors.of(embeddings.filter(col("label").isNotNull()), "label")
        if vectors.count:
            clusters = _cluster_vectors(vectors, config)
        else:
            clusters = spark.createDataFrame(
                [], "vec_id bigint, n_links bigint, component bigint"
            )
        joined = embeddings.select(col("vec_id").cast("bigint")).join(
            clusters, "vec_id", "left"
        )
        component = coalesce("component", "vec_id")
        return persist_result(
            joined.select(
                "vec_id",
                coalesce("n_links", lit(0)).alias("n_links"),
                component.alias("component_id"),
                component.eqNullSafe(col("vec_id")).alias("kept"),
            )
        )


def _cluster_vectors(vectors: Vectors, config: EmbeddingDedupConfig) -> DataFrame:
    """Return ``n_links`` and ``component`` for every valid vector with at least one link."""
    grouped = vectors.rows.groupBy("label", "embedding")
    distinct, n_distinct = materialize_and_count(
        grouped.agg(F.min("vec_id").alias("vec_id"), count("*").alias("n_copies"))
    )
    sample = Vectors(distinct, n_distinct, vectors.dimension).sample(config.fit_rows)
    sample = to_unit_vectors(sample["embedding"])
    key_bits = _choose_key_bits(distinct, config.bucket_rows)
    quantizer = Quantiser.fit(
        sample, config.min_cosine, config.recall, key_bits, config.seed
    )
    centroids = _find_dense_centroids(sample, config.min_cosine)
    encoded = materialize(
        _encode_vectors(distinct, quantizer, centroids, config.min_cosine)
    )

    entries = _partition_by_tile(_build_hash_table_entries(encoded, config.block_rows))
    candidates = entries.mapInArrow(
        partial(_retrieve_candidates, quantizer.radius), entries.schema
    )
    with_vectors = candidates.join(
        encoded.select("item", "embedding", "n_copies"), "item"
    )
    rerank = partial(_rerank_candidates, quantizer.radius, config.min_cosine)
    tile_edges = _partition_by_tile(with_vectors).mapInArrow(
        rerank, f"{EDGE_SCHEMA}, n bigint"
    )
    edges = materialize(tile_edges.unionByName(_build_clique_edges(encoded)))

    results = (
        encoded.join(edges.groupBy("item").agg(F.sum("n").alias("n")), "item", "left")
        .join(connected_components(edges), "item", "left")
        .select(
            "label",
            "embedding",
            (coalesce("n", lit(0)) + col("n_copies") - 1).alias("n_links"),
            coalesce("component", "item").alias("component"),
        )
    )
    # Materialize so that Spark can split join keys that are skewed by many copies of one vector.
    linked = materialize(results.filter(col("n_links") > 0))
    return vectors.rows.join(linked, ["label", "embedding"])


def _choose_key_bits(vectors: DataFrame, bucket_rows: int) -> int:
    (max_rows,) = vectors.groupBy("label").count().agg(F.max("count")).first()
    return min(
        max(math.ceil(math.log2(max_rows / bucket_rows)), _MIN_KEY_BITS), MAX_KEY_BITS
    )


def _find_dense_centroids(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return the unit-length centroids of the near-duplicate clusters found in the sample."""
    centroids = [sample[:0]]
    is_unassigned = np.ones(len(sample), bool)
    for seed_index in range(0, len(sample), math.ceil(len(sample) / _CLIQUE_SEEDS)):
        is_neighbor = is_unassigned & (sample @ sample[seed_index] >= min_cosine)
        if is_neighbor.sum() >= _MIN_CLIQUE:
            centroids.append(
                l2_normalize(sample[is_neighbor].mean(axis=0, keepdims=True))
            )
            is_unassigned &= ~is_neighbor
    return np.concatenate(centroids)


def _encode_vectors(
    vectors: DataFrame, quantizer: Quantiser, centroids: np.ndarray, min_cosine: float
) -> DataFrame:
    """Return each vector as an ``item`` with its binary ``code`` and its ``clique``, if any."""
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9

    def encode(embeddings: pa.Array) -> pa.Array:
        unit_vectors = to_unit_vectors(embeddings)
        # Column 0 represents no clique, and is the argmax unless a centroid is close enough.
        cosines = np.insert(unit_vectors @ centroids.T, 0, half_angle_cosine, axis=1)
        cliques = cosines.argmax(axis=1) + _NO_CLIQUE
        columns = {
            "code": matrix_to_list_array(quantizer.codes(unit_vectors)),
            "clique": cliques,
        }
        return pa.record_batch(columns).to_struct_array()

    encoded = arrow_udf(encode, "code array<int>, clique bigint")("embedding")
    items = vectors.withColumnRenamed("vec_id", "item")
    return items.withColumn("encoded", encoded).select(*items.columns, "encoded.*")


def _build_clique_edges(encoded: DataFrame) -> DataFrame:
    """Link each clique member to the clique's smallest item, with a count of the other vectors."""
    members = encoded.filter(col("clique") != _NO_CLIQUE)
    cliques = members.groupBy("label", "clique").agg(
        F.min("item").alias("component"), F.sum("n_copies").alias("size")
    )
    n_neighbors = (col("size") - col("n_copies")).alias("n")
    joined = members.join(materialize(cliques), ["label", "clique"])
    return joined.select("item", "component", n_neighbors)


def _build_hash_table_entries(encoded: DataFrame, block_rows: int) -> DataFrame:
    """Emit each item's code into its bucket in every table, once per tile containing its block.

    In an oversized bucket, the largest clique forms the inner blocks, which are only paired with
    outer blocks.
    """
    keys = posexplode("code").alias("table", "key")
    entries = encoded.select("label", keys, "item", "code", "clique")
    clique_size = when(col("clique") != _NO_CLIQUE, col("count"))
    inner_rows = coalesce(F.max(clique_size), lit(0))
    clique_counts = entries.groupBy(*_BUCKET_KEYS, "clique").count()
    bucket_sizes = clique_counts.groupBy(_BUCKET_KEYS).agg(
        max_by("clique", clique_size).alias("inner_clique"),
        ceil(inner_rows / block_rows).alias("n_inner"),
        ceil((F.sum("count") - inner_rows) / block_rows).alias("n_outer"),
        F.sum("count").alias("n_rows"),
    )
    oversized_buckets = materialize(bucket_sizes.filter(col("n_rows") > block_rows))

    is_inner = col("clique") == col("inner_clique")
    item_hash = xxhash64("item")
    n_inner = coalesce("n_inner", lit(0))
    n_outer = coalesce("n_outer", lit(1))
    block = when(is_inner, n_outer + pmod(item_hash, n_inner)).otherwise(
        pmod(item_hash, n_outer)
    )
    n_paired_blocks = when(is_inner, n_outer).otherwise(n_outer + n_inner)
    return (
        entries.join(oversized_buckets, _BUCKET_KEYS, "left")
        .filter(n_paired_blocks > 0)
        .withColumn("block", block)
        .withColumn("met", explode(sequence(lit(0), n_paired_blocks - 1)))
        .withColumn("low_block", least("block", "met"))
        .withColumn("high_block", greatest("block", "met"))
        .select(*_TILE_KEYS, "block", "item", "code", "clique")
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)


class _TileBatch:
    """The binary codes of a batch of complete tiles."""

    def __init__(self, batch: pa.RecordBatch, radius: int):
        self._codes = list_array_to_matrix(batch["code"])
        self._radius = radius
        self._tables = batch["table"].to_numpy()
        self._blocks = batch["block"].to_numpy()
        self._cliques = batch["clique"].to_numpy()
        self._has_two_blocks = (
            batch["low_block"].to_numpy() != batch["high_block"].to_numpy()
        )

    def candidates(self, tile: slice) -> np.ndarray:
        """Return a mask of the row pairs within the Hamming radius that this tile must compare."""
        codes = self._codes[tile]
        blocks = self._blocks[tile]
        table = self._tables[tile.start]
        sides = blocks if self._has_two_blocks[tile.start] else np.arange(len(codes))
        cliques = self._cliques[tile]
        is_candidate = sides[:, None] != sides
        is_candidate &= (cliques[:, None] != cliques) | (cliques == _NO_CLIQUE)
        keys = np.ascontiguousarray(codes.T)
        for start in range(0, len(codes), _ROWS_PER_CHUNK):
            rows = slice(start, start + _ROWS_PER_CHUNK)
            distances = np.bitwise_count(keys[:, rows, None] ^ keys[:, None, :])
            is_candidate[rows] &= distances.sum(axis=0, dtype=np.uint16) <= self._radius
            is_candidate[rows] &= distances[:table].all(axis=0)
        return is_candidate


def _retrieve_candidates(radius: int, batches: Batches) -> Batches:
    """Keep only the entries that have at least one candidate in their tile."""
    for batch, tiles in rebatch_by_group(batches, _TILE_KEYS):
        tile_batch = _TileBatch(batch, radius)
        has_candidate = np.zeros(len(batch), bool)
        for tile in tiles:
            if tile.stop - tile.start > 1:
                has_candidate[tile] = tile_batch.candidates(tile).any(axis=1)
        yield batch.filter(has_candidate)


def _rerank_candidates(radius: int, min_cosine: float, batches: Batches) -> Batches:
    """Verify candidates by cosine, yielding each linked vector's link count and root per tile."""
    for batch, tiles in rebatch_by_group(batches, _TILE_KEYS):
        tile_batch = _TileBatch(batch, radius)
        vectors = to_unit_vectors(batch["embedding"])
        items = batch["item"].to_numpy()
        n_copies = batch["n_copies"].to_numpy()
        roots = items.copy()
        n_links = np.zeros(len(batch), np.int64)
        for tile in tiles:
            is_similar = vectors[tile] @ vectors[tile].T >= min_cosine
            is_edge = np.triu(tile_batch.candidates(tile) & is_similar)
            n_links[tile] = (is_edge | is_edge.T) @ n_copies[tile]
            roots[tile] = items[tile][
                local_connected_components(len(is_edge), *np.nonzero(is_edge))
            ]
        edges = pa.record_batch({"item": items, "component": roots, "n": n_links})
        yield edges.filter(n_links > 0)
