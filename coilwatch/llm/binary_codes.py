"""Executor-side helpers for learned binary quantisation of vectors."""

from dataclasses import dataclass

import numpy as np

ROTATION_STEPS = 20


@dataclass(frozen=True)
class Quantiser:
    """Binary quantiser that normalises and centres a vector, multiplies it by `projection` and keeps the sign bits."""

    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, n_bits: int, seed: int) -> "Quantiser":
        """Fit by iterative quantisation (Gong and Lazebnik 2011): rotate the PCA axes to minimise quantisation error.

        If there are more bits than dimensions, each additional block of bits gets its own rotation.
        """
        normalised = unit_vectors(vectors)
        centre = normalised.mean(axis=0)
        n_axes = min(n_bits, vectors.shape[1])
        centred = normalised - centre
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -n_axes:]
        projected = centred @ axes
        rng = np.random.default_rng(seed)
        rotations = []
        for _ in range(-(-n_bits // n_axes)):
            rotation = np.linalg.qr(rng.standard_normal((n_axes, n_axes))).Q
            for _ in range(ROTATION_STEPS):
                u, _, vh = np.linalg.svd(
                    projected.T @ np.copysign(1.0, projected @ rotation)
                )
                rotation = u @ vh
            rotations.append(axes @ rotation)
        return cls(centre, np.hstack(rotations)[:, :n_bits])

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's binary code, packed into a row of 64-bit integers."""
        return np.packbits(
            (unit_vectors(vectors) - self.centre) @ self.projection > 0, axis=1
        ).view(np.int64)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two to avoid overflow and underflow when squaring. Preserves cosines."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1])


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
