"""Validate and normalize embedding vectors for cosine similarity."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, exists, forall, struct, xxhash64

from region_risk.llm.arrays import list_array_to_matrix
from region_risk.sources.scratch import materialize


class Vectors(NamedTuple):
    """A materialized table with a unique ``vec_id`` and a valid ``embedding`` in every row."""

    rows: DataFrame
    count: int
    dimension: int

    @classmethod
    def of(
        cls, df: DataFrame, *extra_cols: str, dimension: int | None = None
    ) -> "Vectors":
        """Validate and deduplicate the embeddings, retaining ``extra_cols``.

        Drops rows with a null id, and vectors that are null, all zeros, contain a null or non-finite
        element, or whose length differs from ``dimension`` (by default the most common length).
        Among rows with the same id, the first in sort order is kept.
        """
        vector = col("embedding")
        is_valid = forall(vector, _is_finite) & exists(vector, lambda part: part != 0)
        valid_df = df.filter(col("vec_id").isNotNull() & is_valid)
        first_row = F.min(struct(*extra_cols, "embedding")).alias("first")
        deduplicated_df = valid_df.groupBy(
            col("vec_id").cast("bigint").alias("vec_id")
        ).agg(first_row)
        materialized_df = materialize(deduplicated_df.select("vec_id", "first.*"))

        length_counts_df = materialized_df.groupBy(
            F.size(vector).alias("length")
        ).count()
        if dimension is not None:
            length_counts_df = length_counts_df.filter(col("length") == dimension)
        length, count = length_counts_df.orderBy(desc("count"), "length").first() or (
            0,
            0,
        )
        return cls(materialized_df.filter(F.size(vector) == length), count, length)

    def sample(self, size: int) -> pa.Table:
        """Sample up to ``size`` rows with the lowest id hashes, independent of partitioning."""
        normalized_hash = xxhash64("vec_id") / 2.0**64 + 0.5
        candidates_df = self.rows.filter(
            normalized_hash <= (2 * size + 100) / max(self.count, 1)
        )
        return (
            candidates_df.orderBy(normalized_hash, "vec_id")
            .limit(size)
            .toArrow()
            .sort_by("vec_id")
        )


def to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert valid embeddings to float64 unit vectors, so dot products are cosine similarities."""
    vectors = list_array_to_matrix(embeddings).astype(np.float64)
    # Scaling by a power of two is lossless and prevents overflow or underflow when squaring.
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return l2_normalize(np.ldexp(vectors, -exponents))


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row of a matrix to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _is_finite(part: Column) -> Column:
    return part.isNotNull() & (F.abs(part.cast("double")) < float("inf"))
