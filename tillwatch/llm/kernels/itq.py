"""Iterative quantisation (ITQ; Gong and Lazebnik, 2011), with binary codes split for multi-index hashing."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa

_BITS_PER_ROTATION, _ITERATIONS = 64, 25
_SIGNATURE_BITS, _TRIALS = 128, 8192
# Approximate cost of shuffling a vector into one more table, measured in comparisons within a tile.
_COMPARISONS_PER_ROW = 256

VECTORS_PER_BUCKET = 16


@dataclass(frozen=True, eq=False)
class Quantiser:
    """Encodes a unit vector as one ``width``-bit code per hash table, plus a short signature.

    Neighbours are expected to collide in at least one table and have signatures within Hamming distance ``radius``.
    ``crowding`` is the probability that two unrelated vectors collide in a given table.
    """

    mean: np.ndarray
    planes: list[np.ndarray]
    signature_planes: np.ndarray
    radius: int
    crowding: float

    @property
    def tables(self) -> int:
        return len(self.planes)

    @property
    def width(self) -> int:
        return self.planes[0].shape[1]

    def codes(self, vectors: np.ndarray, tables: int | None = None) -> np.ndarray:
        """Return a row of hash codes per unit vector, optionally limited to the first ``tables`` tables."""
        centred = vectors - self.mean
        codes = np.empty((len(vectors), len(self.planes[:tables])), np.int64)
        for table, planes in enumerate(self.planes[:tables]):
            codes[:, table] = (centred @ planes > 0) @ (1 << np.arange(self.width))
        return codes

    def signatures(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's signature as a row of two 64-bit words."""
        return np.packbits(
            (vectors - self.mean) @ self.signature_planes > 0, axis=1
        ).view(np.int64)


def fit_quantiser(
    sample: np.ndarray,
    width: int,
    min_cosine: float,
    recall: float,
    seed: int,
    max_tables: int = 2048,
) -> Quantiser:
    """Learn rotations on half of a sample of unit vectors and calibrate the table count on the other half.

    The width is fixed, and tables are added until ``recall`` is reached on calibration pairs at exactly
    ``min_cosine``. Centring the vectors balances the bits, but also widens the angles between neighbours.
    It is skipped if the extra tables would cost more than the bucket skew it avoids.
    """

    def fit(mean: np.ndarray, limit: float) -> Quantiser | None:
        return _fit_centred(
            mean,
            sample,
            width,
            min_cosine,
            recall,
            np.random.default_rng(seed),
            int(limit),
        )

    uncentred = fit(np.zeros(sample.shape[1]), max_tables)
    if uncentred is None:
        raise ValueError(
            f"{max_tables} tables of {width} bits miss the recall; allow more, or lower target_recall"
        )
    expected_collisions = uncentred.crowding * (VECTORS_PER_BUCKET << width)
    break_even = uncentred.tables * (4 + expected_collisions / _COMPARISONS_PER_ROW)
    return fit(sample[::2].mean(axis=0), min(break_even, max_tables)) or uncentred


def learn_rotation(projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation that minimises the binary quantisation error of centred points, from a random start."""
    rotation, _ = np.linalg.qr(rng.standard_normal((projected.shape[1],) * 2))
    for _ in range(_ITERATIONS):
        binary_codes = np.where(projected @ rotation > 0, 1.0, -1.0)
        # The regularisation term preserves the rotation in directions where the sample has zero variance.
        left, _, right = np.linalg.svd(projected.T @ binary_codes + 1e-9 * rotation)
        rotation = left @ right
    return rotation


def unit_vectors(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Return L2-normalised float64 vectors, zero-padded or folded by summation to match ``dimension``."""
    sizes = vectors.value_lengths().to_numpy()
    normalised = np.zeros((len(vectors), dimension))
    for size in set(sizes.tolist()):
        values = (
            vectors.filter(sizes == size)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, size)
        )
        # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        if size != dimension:
            values = (
                np.pad(values, ((0, 0), (0, -size % dimension)))
                .reshape(len(values), -1, dimension)
                .sum(axis=1)
            )
        normalised[sizes == size] = _l2_normalise(values)
    return normalised


def _fit_centred(
    mean: np.ndarray,
    sample: np.ndarray,
    width: int,
    min_cosine: float,
    recall: float,
    rng: np.random.Generator,
    max_tables: int,
) -> Quantiser | None:
    pairs = _make_calibration_pairs(
        sample[1::2] if len(sample) > 1 else sample, min_cosine, rng
    )
    first, second = (side - mean for side in pairs)
    planes = _iter_rotated_planes(sample[::2] - mean, rng)
    # Split the false-negative budget evenly between the hash tables and the Hamming radius filter.
    target = (1 + recall) / 2
    signature = np.column_stack(list(islice(planes, _SIGNATURE_BITS)))
    radius = np.quantile(
        ((first @ signature > 0) != (second @ signature > 0)).sum(axis=1),
        target,
        method="higher",
    )

    table_planes = []
    matched = np.zeros(_TRIALS, bool)
    collision_rates = []
    while len(table_planes) < max_tables:
        table_planes.append(np.column_stack(list(islice(planes, width))))
        bits = first @ table_planes[-1] > 0
        matched |= (bits == (second @ table_planes[-1] > 0)).all(axis=1)
        collision_rates.append((bits[1:] == bits[:-1]).all(axis=1).mean())
        if matched.mean() >= target:
            return Quantiser(
                mean,
                table_planes,
                signature,
                int(radius),
                float(np.mean(collision_rates)),
            )
    return None


def _iter_rotated_planes(
    centred: np.ndarray, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield hyperplane normals indefinitely by applying newly learned rotations to the principal axes."""
    axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_BITS_PER_ROTATION:]
    while True:
        yield from (axes @ learn_rotation(centred @ axes, rng)).T


def _make_calibration_pairs(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled unit vectors with copies rotated to the given cosine, in directions where the sample varies."""
    anchors, heads, tails = (
        vectors[rng.integers(len(vectors), size=_TRIALS)] for _ in range(3)
    )
    direction = _l2_normalise(heads - tails) + 0.3 * _l2_normalise(
        rng.standard_normal(anchors.shape)
    )
    direction = _l2_normalise(
        direction - anchors * (direction * anchors).sum(axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + np.sqrt(1 - cosine**2) * direction


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )
