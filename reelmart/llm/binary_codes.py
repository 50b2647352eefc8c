"""Binary quantization of randomly rotated vectors, with unbiased inner product estimates.

This follows RaBitQ (Gao and Long, 2024). A unit vector is randomly rotated and reduced to its sign
bits. Its *correction factor* is the cosine similarity between the vector and that code. Dividing a
code by its factor gives an unbiased estimate of the vector, and the factor determines the error
magnitude. Each vector is encoded under two independent rotations, so one vector's first code and
another's second give an unbiased estimate of their inner product without the original vectors.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

# Low-dimensional vectors are rotated into this many dimensions to reduce estimation error.
MIN_BITS = 256


@dataclass(frozen=True)
class Quantizer:
    """Binary quantizer for vectors of a fixed dimension."""

    #: Two matrices with orthonormal rows, each mapping the input dimension to the code dimension.
    rotations: np.ndarray

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return both bit-packed codes and both correction factors for each unit vector."""
        rotated = np.moveaxis(unit_vectors.astype(np.float32) @ self.rotations, 0, 1)
        factors = np.abs(rotated).sum(axis=2) / np.sqrt(np.float32(rotated.shape[2]))
        return np.packbits(rotated > 0, axis=2), factors

    def decode(
        self, codes: np.ndarray, factors: np.ndarray, code_index: int
    ) -> np.ndarray:
        """Return an unbiased estimate of each vector from its first (0) or second (1) code."""
        signs = np.unpackbits(codes[:, code_index], axis=1).astype(np.float32) * 2 - 1
        scale = factors[:, code_index, None] * np.sqrt(np.float32(signs.shape[1]))
        return signs @ self.rotations[code_index].T / scale

    def standard_errors(
        self, left: np.ndarray, right: np.ndarray, cosine: float
    ) -> np.ndarray:
        """Compute pairwise standard errors from correction factors, at similarity ``cosine``."""
        _, dimension, n_bits = self.rotations.shape
        left_var = (1 / left**2 - 1).clip(0)[:, None]
        right_var = (1 / right**2 - 1).clip(0)[None, :]
        variance = (left_var + right_var) * (1 - cosine**2) + left_var * right_var * (
            dimension / n_bits
        )
        return np.sqrt(variance / (n_bits - 1))


@lru_cache(maxsize=4)
def quantizer_for(dimension: int, seed: int) -> Quantizer:
    """Build a quantizer deterministically from ``seed``, so every task gets the same one."""
    n_bits = max(MIN_BITS, -(-dimension // 8) * 8)
    samples = np.random.default_rng([seed, dimension]).standard_normal(
        (2, n_bits, dimension)
    )
    basis, upper_triangular = np.linalg.qr(samples)
    # Normalize the signs so the rotation is uniformly distributed and reproducible across machines.
    basis *= np.sign(np.diagonal(upper_triangular, axis1=1, axis2=2))[:, None, :]
    return Quantizer(np.ascontiguousarray(basis.transpose(0, 2, 1), np.float32))
