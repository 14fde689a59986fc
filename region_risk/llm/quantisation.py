"""Binary codes for unit vectors, learned by iterative quantisation (ITQ).

The centred vectors are projected onto their principal axes and rotated to minimise their distance
to the vertices of a hypercube, which spreads the variance evenly over balanced bits (Gong and
Lazebnik, "Iterative Quantization"). Each code is split into substrings, each used as the key of one
hash table (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing").
"""

import math
from dataclasses import dataclass

import numpy as np

from region_risk.llm.vectors import l2_normalize

MAX_KEY_BITS = 30
_MAX_TABLES = 64
_MAX_AXES = 128
_ROTATION_ITERATIONS = 20
_N_CALIBRATION_PAIRS = 8192
# Fully centring a tight cluster would give its near duplicates dissimilar codes.
_MAX_CENTROID_NORM = 0.5


@dataclass(frozen=True)
class Quantiser:
    """Encodes vectors as ``n_tables`` hash keys.

    The codes of near duplicates are within Hamming distance ``radius`` of each other.
    """

    centre: np.ndarray
    projection: np.ndarray
    n_tables: int
    key_bits: int
    radius: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, cosine: float, recall: float, key_bits: int, seed: int
    ) -> "Quantiser":
        """Fit enough hash tables for pairs at similarity ``cosine`` to collide with ``recall``.

        A single rotation yields too few bits, so more are learned from different random
        initialisations. Recall is measured on calibration pairs at exactly that similarity. If the
        maximum number of tables is not enough, keys are shortened below ``key_bits`` bits, falling
        back to a single bucket.
        """
        rng = np.random.default_rng(seed)
        mean = sample.mean(axis=0)
        centre = (
            mean * _MAX_CENTROID_NORM / max(np.linalg.norm(mean), _MAX_CENTROID_NORM)
        )
        centred = sample - centre
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, ::-1][:, :_MAX_AXES]
        left, right = (
            side - centre for side in _generate_calibration_pairs(sample, cosine, rng)
        )

        projection = axes[:, :0]
        bit_diffs = np.zeros((len(left), 0), bool)
        for bits in range(key_bits, 0, -1):
            missed = np.ones(len(left), bool)
            for n_tables in range(1, _MAX_TABLES + 1):
                code_length = n_tables * bits
                while projection.shape[1] < code_length:
                    hyperplanes = axes @ learn_rotation(centred @ axes, rng)
                    projection = np.hstack([projection, hyperplanes])
                    bit_diffs = np.hstack(
                        [
                            bit_diffs,
                            (left @ hyperplanes > 0) != (right @ hyperplanes > 0),
                        ]
                    )
                missed &= bit_diffs[:, code_length - bits : code_length].any(axis=1)
                if missed.mean() <= 1 - recall:
                    distances = bit_diffs[:, :code_length].sum(axis=1)
                    radius = math.ceil(distances.max() + distances.std())
                    return cls(
                        centre, projection[:, :code_length], n_tables, bits, radius
                    )
        return cls(centre, projection[:, :0], n_tables=1, key_bits=0, radius=0)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the hash keys, with one row per unit vector and one column per table."""
        bits = (vectors - self.centre) @ self.projection > 0
        keys = bits.reshape(len(vectors), self.n_tables, self.key_bits)
        return (keys @ (1 << np.arange(self.key_bits))).astype(np.int32)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation by alternating binarisation and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2)).Q
    for _ in range(_ROTATION_ITERATIONS):
        binary_codes = np.where(points @ rotation > 0, 1.0, -1.0)
        # Regularise with the previous rotation to fix directions a small sample does not constrain.
        u, _, vt = np.linalg.svd(points.T @ binary_codes + 1e-6 * rotation)
        rotation = u @ vt
    return rotation


def _generate_calibration_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs at similarity ``cosine``, near but distinct from the training sample."""

    def perturb(vectors: np.ndarray) -> np.ndarray:
        noise = 0.1 * l2_normalize(rng.normal(size=vectors.shape))
        targets = rng.choice(sample, len(vectors)) + noise
        orthogonal = l2_normalize(
            targets - vectors * (targets * vectors).sum(axis=1, keepdims=True)
        )
        return l2_normalize(cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal)

    left = perturb(rng.choice(sample, _N_CALIBRATION_PAIRS))
    return left, perturb(left)
