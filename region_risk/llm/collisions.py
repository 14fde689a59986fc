"""Verify LSH bucket collisions and cluster similar texts without enumerating candidate pairs.

A single bucket may hold a third of all texts, so enumerating its pairs is infeasible. It is also
unnecessary: an edge between two texts that are already connected does not change the result.

1. Texts with identical shingle sets are deduplicated by fingerprint and linked to the first one.
2. Each colliding text is assigned to a center, the text in its buckets with the most collisions,
   and compared with that center and the other texts assigned to it. This resolves a cluster of
   duplicates in linear time.
3. Buckets that still span several components are compared exhaustively, block by block, skipping
   pairs within the center's component. No colliding pair that affects the result is missed.
   Shared boilerplate fills buckets with dissimilar texts. These are pruned first, in linear time,
   based on how many of their shingles occur in no other component assigned to the same center.

Aggregates are materialized before being joined back, because only then can Spark split skewed keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from region_risk.llm.arrays import (
    Batches,
    slice_by_bytes,
    releasing_memory,
    split_batches,
    rebatch_by_group,
)
from region_risk.llm.components import EDGE_SCHEMA, connected_components
from region_risk.llm.minmax_hash import SimilarityConfig
from region_risk.llm.sieve import bitmap_prefilter
from region_risk.sources.scratch import materialize, materialize_with_figures

# Fixed cost added to each text's shingle count, which bounds the number of texts per block.
_PER_TEXT_OVERHEAD = 250
# Up to this many outer blocks, comparing all block pairs is cheaper than pruning by shingle counts.
_SMALL_BLOCK_COUNT = 4
_TILE_KEYS = ["centre", "block", "other_block"]


@dataclass(frozen=True)
class CandidateVerifier:
    """Compares colliding texts exactly, in tiles of two blocks of about ``block_shingles`` each."""

    similarity: SimilarityConfig
    block_shingles: int = 1_000_000

    def groups(
        self, sketches: DataFrame, texts: DataFrame, text_key: list[str]
    ) -> DataFrame:
        """Return each ``item`` connected to a smaller one, with the smallest as ``component``.

        ``sketches`` must be materialized and contain ``item``, the sketch columns and the
        ``text_key`` join columns used to look up each item's ``text`` in ``texts``.
        """
        distinct, duplicate_edges = _split_exact_duplicates(
            sketches.filter(col("n_shingles") > 0)
        )
        candidates = materialize(_find_colliding_items(distinct))
        keys = sketches.select(sorted({"item", *text_key}))
        candidate_keys = keys.join(candidates, "item", "left_semi").distinct()
        matched = bitmap_prefilter(texts, candidate_keys, *text_key).likely.join(
            candidate_keys, text_key
        )
        texts = materialize(matched.select("item", "text"))

        star_edges = self._compare(
            _assign_to_centers(candidates), texts, exhaustive=False
        )
        other_edges = self._compare(
            _find_unresolved_items(candidates, star_edges), texts, exhaustive=True
        )
        return connected_components(
            duplicate_edges.unionByName(star_edges).unionByName(other_edges)
        )

    def _compare(
        self, assignments: DataFrame, texts: DataFrame, exhaustive: bool
    ) -> DataFrame:
        """Find edges between the ``known`` components of the items assigned to each ``centre``.

        The center's component forms the inner blocks and all other items the outer blocks. Each
        outer block is compared with every inner block and, if ``exhaustive``, every other outer
        block.
        """
        assignments = materialize(assignments)
        block_counts, max_outer_blocks = self._count_blocks(assignments)
        if exhaustive and max_outer_blocks > _SMALL_BLOCK_COUNT:
            large_groups = assignments.join(
                block_counts.filter(col("n_outer") > _SMALL_BLOCK_COUNT),
                "centre",
                "left_semi",
            )
            isolated = _find_isolated_items(
                large_groups.join(texts, "item"), self.similarity
            )
            assignments = materialize(
                assignments.join(isolated, ["centre", "item"], "left_anti")
            )
            block_counts, _ = self._count_blocks(assignments)

        def hash_to_block(count_column: str) -> Column:
            return pmod(xxhash64("item"), col(count_column))

        is_inner = _in_center_component()
        n_inner = col("n_inner")
        last_block = col("n_inner") + col("n_outer") - 1
        block = when(is_inner, hash_to_block("n_inner")).otherwise(
            n_inner + hash_to_block("n_outer")
        )
        paired_blocks = when(is_inner, sequence(n_inner, last_block)).otherwise(
            array_remove(
                sequence(lit(0), last_block if exhaustive else n_inner - 1), block
            )
        )
        tiles = (
            assignments.join(block_counts, "centre")
            .join(texts, "item")
            .select(
                "centre",
                "known",
                "text",
                block.alias("own"),
                explode(paired_blocks).alias("met"),
            )
            .withColumns(
                {"block": least("own", "met"), "other_block": greatest("own", "met")}
            )
        )
        sorted_tiles = (
            tiles.drop("own", "met")
            .repartition(*_TILE_KEYS)
            .sortWithinPartitions(*_TILE_KEYS)
        )
        return materialize(
            sorted_tiles.mapInArrow(
                partial(_find_tile_edges, self.similarity), EDGE_SCHEMA
            )
        )

    def _count_blocks(self, assignments: DataFrame) -> tuple[DataFrame, int]:
        """Return the inner and outer block counts per center, and the maximum outer count."""

        def count_blocks_where(condition: Column) -> Column:
            total_cost = F.sum(when(condition, col("n_shingles") + _PER_TEXT_OVERHEAD))
            return least(ceil(total_cost / self.block_shingles), count_if(condition))

        block_counts = assignments.groupBy("centre").agg(
            count_blocks_where(_in_center_component()).alias("n_inner"),
            count_blocks_where(~_in_center_component()).alias("n_outer"),
        )
        materialized = materialize_with_figures(
            block_counts.filter(col("n_outer") > 0), most=F.max("n_outer")
        )
        return materialized.rows, materialized.figures["most"] or 0


def _in_center_component() -> Column:
    return col("known") == col("centre")


def _split_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first sketch of each distinct shingle set, and edges to it from its duplicates."""
    fingerprints = sketches.groupBy("fingerprint").agg(
        F.min("item").alias("component"), F.max("item").alias("last")
    )
    duplicated = materialize(
        fingerprints.filter(col("component") < col("last")).drop("last")
    )
    possible_duplicates, unique = bitmap_prefilter(sketches, duplicated, "fingerprint")
    labeled = possible_duplicates.join(duplicated, "fingerprint", "left")
    is_first = coalesce("component", "item") == col("item")
    distinct = unique.unionByName(labeled.filter(is_first).drop("component"))
    return distinct, materialize(labeled.filter(~is_first).select("item", "component"))


def _find_colliding_items(sketches: DataFrame) -> DataFrame:
    """Return items that share a bucket, with those ``buckets`` and a ``centrality`` score."""
    entries = sketches.select("item", "n_shingles", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        entries.groupBy("bucket").count().filter(col("count") > 1)
    )
    prefiltered, _ = bitmap_prefilter(entries, shared_buckets, "bucket")
    tie_break = xxhash64("item") / 2.0**64
    return (
        prefiltered.join(shared_buckets, "bucket")
        .groupBy("item")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            collect_set("bucket").alias("buckets"),
            (F.sum("count") + tie_break).alias("centrality"),
        )
    )


def _assign_to_centers(candidates: DataFrame) -> DataFrame:
    """Assign each item to the most central item it collides with, and each center to itself."""
    entries = _explode_buckets(candidates)
    bucket_centers = entries.groupBy("bucket").agg(
        max_by("item", "centrality").alias("head"),
        F.max("centrality").alias("head_centrality"),
    )
    item_centers = (
        entries.join(materialize(bucket_centers), "bucket")
        .groupBy("item", "n_shingles")
        .agg(max_by("head", "head_centrality").alias("centre"))
        .filter(col("centre") != col("item"))
    )
    # A center is the only item in its inner block, so its size does not matter.
    item_and_center = array(
        struct("item", "n_shingles"),
        struct(col("centre").alias("item"), lit(0).cast("bigint").alias("n_shingles")),
    )
    assignments = item_centers.select("centre", inline(item_and_center)).distinct()
    return assignments.withColumn("known", col("item"))


def _find_unresolved_items(candidates: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign the items of each bucket that spans several components to its central component."""
    labels = edges.groupBy("item").agg(F.min("component").alias("component"))
    component = coalesce("component", "item")
    entries = _explode_buckets(
        candidates.join(labels, "item", "left").withColumn("known", component)
    )
    buckets = entries.groupBy("bucket").agg(
        max_by("known", "centrality").alias("centre"),
        (F.min("known") < F.max("known")).alias("is_split"),
    )
    unresolved = materialize(buckets.filter("is_split").drop("is_split"))
    return (
        entries.join(unresolved, "bucket")
        .select("centre", "item", "n_shingles", "known")
        .distinct()
    )


def _find_isolated_items(
    assignments: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find outer items sharing too few shingles with all other components combined to match any."""

    def hash_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts):
                hashes, offsets = similarity.shingle_sets(texts[row_slice])
                yield pa.ListArray.from_arrays(offsets, hashes.astype(np.int64))

    shingle_hashes = arrow_udf(hash_shingles, "array<bigint>")("text").alias("set")
    shingle_sets = materialize(
        assignments.select("centre", "item", "known", shingle_hashes)
    )
    size = F.size("set").alias("size")
    shingle = explode("set").alias("shingle")
    shingles = shingle_sets.select("centre", "item", "known", size, shingle)
    shingle_flags = shingles.groupBy("centre", "shingle").agg(
        (F.min("known") < F.max("known")).alias("is_shared")
    )
    return (
        shingles.filter(~_in_center_component())
        .join(
            materialize(shingle_flags.filter("is_shared")),
            ["centre", "shingle"],
            "left",
        )
        .groupBy("centre", "item")
        .agg(count("is_shared").alias("n_shared"), F.min("size").alias("size"))
        .filter(col("n_shared") < floor(similarity.threshold * col("size")))
    )


def _explode_buckets(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("bucket", explode("buckets")).drop("buckets")


@releasing_memory
def _find_tile_edges(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Link each known component to the center if connected, else to the smallest it reaches."""
    max_diff_ratio = similarity.unshared_share()
    for batch, tiles in rebatch_by_group(split_batches(batches, "text"), _TILE_KEYS):
        sets = []
        for row_slice in slice_by_bytes(batch["text"]):
            hashes, offsets = similarity.shingle_sets(batch["text"][row_slice])
            sets += np.split(hashes, offsets[1:-1])
        labels = batch["known"].to_numpy()
        centers = batch["centre"].to_numpy()
        new_labels = labels.copy()
        for tile in tiles:
            _union_similar_sets(
                sets[tile], new_labels[tile], centers[tile.start], max_diff_ratio
            )
        edges = np.unique(
            np.stack([labels, new_labels])[:, labels != new_labels], axis=1
        )
        yield pa.record_batch({"item": edges[0], "component": edges[1]})


def _union_similar_sets(
    sets: list, labels: np.ndarray, center: int, max_diff_ratio: Fraction
) -> None:
    """Merge the component ``labels`` of every pair of similar sets, in place."""
    sizes = np.array([len(shingles) for shingles in sets])
    bitmaps = _parity_bitmaps(sets, sizes)
    for i in range(1, len(sets)):
        candidates = np.flatnonzero(labels[:i] != labels[i])
        if not len(candidates):
            continue
        total_size = sizes[candidates] + sizes[i]
        max_diff = total_size * max_diff_ratio.numerator // max_diff_ratio.denominator
        may_match = (
            np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(axis=1) <= max_diff
        )
        candidates = candidates[may_match]
        min_matched = (total_size - max_diff)[may_match]
        while len(candidates):
            n_shared = len(
                np.intersect1d(sets[i], sets[candidates[0]], assume_unique=True)
            )
            if 2 * n_shared >= min_matched[0]:
                pair = labels[i], labels[candidates[0]]
                merge_mask = (labels == pair[0]) | (labels == pair[1])
                labels[merge_mask] = center if center in pair else min(pair)
            is_unmerged = labels[candidates[1:]] != labels[i]
            candidates = candidates[1:][is_unmerged]
            min_matched = min_matched[1:][is_unmerged]


def _parity_bitmaps(sets: list, sizes: np.ndarray) -> np.ndarray:
    """Build one bitmap per set, in which each shingle toggles one bit.

    Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference. This cheaply prunes most dissimilar pairs, with no false
    negatives.
    """
    width = 64 * (int(sizes.sum()) // len(sets) // 24 + 1)
    bit_indices = (np.concatenate(sets) % width).astype(np.int64)
    counts = np.zeros(len(sets) * width, np.uint8)
    np.add.at(
        counts,
        bit_indices + np.repeat(np.arange(len(sets)) * width, sizes),
        np.uint8(1),
    )
    return np.packbits(counts & 1).view(np.uint64).reshape(len(sets), -1)
