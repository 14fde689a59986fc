"""Min-max hash signatures and LSH banding for shingle sets.

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard
similarity, and the same holds for the maximum. Keeping both gives two signature values per
permutation. They are negatively correlated, so the fraction of matching values stays unbiased and
has slightly lower variance than plain MinHash (Ji et al., "Min-Max Hash for Jaccard Similarity").
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from region_risk.llm.arrays import to_binary_array, matrix_to_list_array, mix64
from region_risk.llm.words import Words, distinct_per_text

SKETCH_SCHEMA = "n_shingles bigint, fingerprint binary, buckets array<bigint>"


@dataclass(frozen=True)
class SimilarityConfig:
    """The word shingle size and minimum Jaccard similarity that define near-duplicate texts."""

    shingle_words: int = 5
    threshold: float = 0.75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and the threshold must lie in (0, 1]"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets."""
        return distinct_per_text(*Words.of(texts).shingles(self.shingle_words))

    def unshared_share(self) -> Fraction:
        """Return the maximum symmetric difference of similar sets, relative to their total size."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (1 - threshold) / (1 + threshold)


@dataclass(frozen=True)
class Banding:
    """LSH parameters: ``bands`` bands of ``rows`` values. Sets collide if any full band matches."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, threshold: float, max_miss_rate: float, max_values: int
    ) -> "Banding":
        """Return the most selective banding that meets ``max_miss_rate`` at the threshold.

        Longer bands produce fewer false positives, but more bands are needed for the same recall.
        """
        for rows in range(max_values, 0, -1):
            for bands in range(1, max_values // rows + 1):
                if cls(bands, rows).miss_rate(threshold) <= max_miss_rate:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_values} signature values cannot reach a miss rate of {max_miss_rate}"
        )

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity do not collide in any band."""
        return (1 - similarity**self.rows) ** self.bands


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Return one signature row per non-empty set: its minima per permutation, then its maxima."""
    # The hashes are already uniform, so multiplying by an odd number is an adequate permutation.
    multipliers = (
        mix64(np.arange(1, n_permutations + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    values = hashes.astype(np.uint32)
    permuted = np.empty_like(values)
    extrema = np.empty((2, n_permutations, len(offsets) - 1), np.uint32)
    for multiplier, minima, maxima in zip(multipliers, *extrema):
        np.multiply(values, multiplier, out=permuted)
        np.minimum.reduceat(permuted, offsets[:-1], out=minima)
        np.maximum.reduceat(permuted, offsets[:-1], out=maxima)
    return extrema.reshape(2 * n_permutations, len(offsets) - 1).T


def sketch_columns(
    texts: pa.Array, similarity: SimilarityConfig, banding: Banding
) -> dict:
    """Compute the `SKETCH_SCHEMA` columns: shingle count, 128-bit fingerprint and LSH buckets.

    A text without words gets a null fingerprint and null buckets.
    """
    hashes, offsets = similarity.shingle_sets(texts)
    sizes = np.diff(offsets)
    offsets = np.unique(offsets)
    n_sets = len(offsets) - 1
    n_values = banding.bands * banding.rows

    # A permutation's minimum and maximum are stored far apart, so values in a band are independent.
    signatures = compute_signatures(hashes, offsets, math.ceil(n_values / 2))[
        :, :n_values
    ]
    positional_hashes = mix64(signatures | (np.arange(n_values, dtype=np.uint64) << 32))
    buckets = (
        positional_hashes.reshape(n_sets, banding.bands, banding.rows)
        .sum(axis=2)
        .astype(np.int64)
    )

    hash_sums = np.add.reduceat(np.stack([hashes, mix64(hashes)]), offsets[:-1], axis=1)
    fingerprints = to_binary_array(
        hash_sums.T.ravel().view(np.uint8), 16 * np.arange(n_sets + 1)
    )
    set_indices = pa.array(np.cumsum(sizes > 0) - 1, mask=sizes == 0)
    return {
        "n_shingles": pa.array(sizes),
        "fingerprint": fingerprints.take(set_indices),
        "buckets": matrix_to_list_array(buckets).take(set_indices),
    }
