"""Locality-sensitive hashing (LSH) of unit vectors into E8 lattice cells (Jégou et al., 2008)."""

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations, product

import numpy as np

from firmatlas.workers import register_pickle_by_value

register_pickle_by_value(__name__)


def _shortest_vectors() -> np.ndarray:
    basis = np.eye(8)
    integer_vectors = [
        a * basis[i] + b * basis[j]
        for i, j in combinations(range(8), 2)
        for a, b in product((1, -1), repeat=2)
    ]
    half_integer_vectors = [
        signs for signs in product((0.5, -0.5), repeat=8) if sum(signs) % 2 == 0
    ]
    return np.array(integer_vectors + half_integer_vectors)


# Offsets from a lattice point to the 240 neighbours whose Voronoi cells share a face with its own.
NEIGHBOUR_STEPS = _shortest_vectors()


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each point along the last axis (Conway and Sloane, 1982).

    E8 is the union of the integer vectors with an even sum and the same vectors shifted by 0.5 in every coordinate.
    """
    integer_points = _nearest_even_sum_vector(points)
    half_integer_points = _nearest_even_sum_vector(points - 0.5) + 0.5
    integer_is_closer = np.square(points - integer_points).sum(axis=-1) <= np.square(
        points - half_integer_points
    ).sum(axis=-1)
    return np.where(integer_is_closer[..., None], integer_points, half_integer_points)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH with ``tables`` hash functions, each a random projection onto ``blocks`` copies of E8.

    In addition to its home cell, a vector probes the ``probes`` neighbouring cells whose faces are closest to it.
    Projections are scaled so that vectors exactly at the cosine threshold differ by ``spread`` lattice units per
    coordinate. More blocks reduce random collisions, and more tables or probes increase recall.
    """

    tables: int = 10
    blocks: int = 3
    probes: int = 3
    spread: float = 0.11
    seed: int = 0

    @property
    def code_type(self) -> np.dtype:
        """The dtype of a vector's hash code in one table: its ``home`` cell id and the ``faces`` it probes."""
        return np.dtype([("home", "<i8"), ("faces", "<u2", (self.probes,))])

    def cells(self, unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
        """Return 64-bit cell ids indexed by vector, table and probe. Each vector's home cell comes first."""
        return self.expand(self.codes(unit_vectors, threshold))

    def codes(self, unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
        """Return hash codes indexed by vector and table. They encode :meth:`cells` in less than half the bytes."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        shape = (self.tables, self.blocks, 8)
        projection = (
            self._projection(rng, unit_vectors.shape[1])
            * self.spread
            / np.sqrt(2 - 2 * threshold)
        )
        points = (unit_vectors @ projection).reshape(-1, *shape) + rng.uniform(
            0, 2, shape
        )
        centres = nearest_lattice_points(points)

        codes = np.empty((len(points), self.tables), self.code_type)
        table_salts = rng.integers(2**63, size=self.tables)
        codes["home"] = ((2 * centres).astype(np.int64) * self._factors).sum(
            axis=(2, 3)
        ) + table_salts
        residuals = (points - centres).reshape(-1, 8).astype(np.float32)
        face_scores = (residuals @ NEIGHBOUR_STEPS.T.astype(np.float32)).reshape(
            len(points), *self._steps.shape
        )
        for probe in range(self.probes):
            codes["faces"][..., probe] = nearest_faces = face_scores.argmax(axis=-1)
            np.put_along_axis(face_scores, nearest_faces[..., None], -np.inf, axis=-1)
        return codes

    def expand(self, codes: np.ndarray) -> np.ndarray:
        """Decode :meth:`codes` into cell ids. Uses only integer arithmetic, so results match across machines."""
        home_cells = codes["home"][..., None]
        return np.concatenate(
            [
                home_cells,
                home_cells
                + self._steps[np.arange(self.tables)[:, None], codes["faces"]],
            ],
            axis=-1,
        )

    @cached_property
    def _factors(self) -> np.ndarray:
        """Hash coefficients. Cell ids are linear in the doubled coordinates, so neighbours differ by ``_steps``."""
        return np.random.default_rng(self.seed).integers(
            -(2**63), 2**63, (self.tables, self.blocks, 8)
        )

    @cached_property
    def _steps(self) -> np.ndarray:
        return (self._factors @ (2 * NEIGHBOUR_STEPS).astype(np.int64).T).reshape(
            self.tables, -1
        )

    def _projection(self, rng: np.random.Generator, dimensions: int) -> np.ndarray:
        """Return random axes of equal length, orthogonal within each table as far as ``dimensions`` allows."""
        num_axes = 8 * self.blocks
        bases = np.linalg.qr(
            rng.standard_normal((self.tables, max(dimensions, num_axes), num_axes))
        )[0]
        return np.concatenate(bases[:, :dimensions], axis=1) * np.sqrt(
            max(dimensions, num_axes)
        )


def _nearest_even_sum_vector(points: np.ndarray) -> np.ndarray:
    """Return the nearest integer vector with an even sum.

    If rounding gives an odd sum, the coordinate with the largest rounding error is rounded the other way.
    """
    rounded = np.rint(points)
    error = points - rounded
    max_error_mask = np.abs(error).argmax(axis=-1)[..., None] == np.arange(8)
    return rounded + max_error_mask * np.copysign(
        rounded.sum(axis=-1, keepdims=True) % 2, error
    )
