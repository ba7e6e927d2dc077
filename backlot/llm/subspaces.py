"""Geometry for the subspace pigeonhole join: rotation, coordinate blocks, per-block distance budgets and grids.

Unit vectors with a cosine similarity of at least ``c`` have a squared distance of at most ``2 - 2c``. If the
coordinates are split into blocks and that budget is divided proportionally, at least one block is within its share.
Coordinates are quantized to integers, with the budget widened to cover the rounding error, so that all tasks compute
identical distances.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

UNIT_LENGTH = 1 << 14

# Successive splits make a coordinate's cells 4, 2 and 1 radius wide; narrower cells would only increase replication.
SPLITS_PER_COORDINATE = 3

STRIP_ROWS = 128

_POINT_BATCH_SIZE = 4096

_CELL_HASH_BASE = np.int64(-0x61C8864680B583EB)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow and underflow when squaring. Cosines are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


class Block(NamedTuple):
    """A range of coordinates and the maximum squared distance at which two points are a candidate pair in it."""

    coordinates: slice
    budget: int

    @property
    def size(self) -> int:
        """The number of coordinates in the block."""
        return self.coordinates.stop - self.coordinates.start

    def with_witnesses(self, points: np.ndarray) -> np.ndarray:
        """Select the block's coordinates from full points, followed by up to the same number of other coordinates."""
        num_dims = points.shape[1]
        return points.take(
            (self.coordinates.start + np.arange(min(2 * self.size, num_dims)))
            % num_dims,
            axis=1,
        )

    def within(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking the left-right point pairs within this block's distance budget."""
        left = left.astype(np.float64)
        right = right.astype(np.float64)
        return (
            left @ (2 * right.T) - (right**2).sum(axis=1)
            >= (left**2).sum(axis=1, keepdims=True) - self.budget
        )

    def sweep(
        self, left: np.ndarray, right: np.ndarray | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of all candidate pairs, one strip at a time. Points must be sorted by last coordinate.

        Each strip of left points is compared only with the right points within one radius in that coordinate, which
        the grid splits last. If ``right`` is None, this is a self-join that yields each pair once.
        """
        targets = left if right is None else right
        radius = math.isqrt(self.budget)
        for start in range(0, len(left), STRIP_ROWS):
            strip = left[start : start + STRIP_ROWS]
            low, high = np.searchsorted(
                targets[:, -1],
                [int(strip[0, -1]) - radius, int(strip[-1, -1]) + radius + 1],
            )
            low = start if right is None else low
            i, j = np.divmod(
                np.flatnonzero(self.within(strip, targets[low:high])),
                max(high - low, 1),
            )
            pair_mask = i < j if right is None else slice(None)
            yield start + i[pair_mask], low + j[pair_mask]

    def _grid(self, splits: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell widths and hash multipliers of the leading coordinates, which are split round-robin."""
        depths = np.minimum(
            (splits - np.arange(min(self.size, splits)) - 1) // self.size + 1,
            SPLITS_PER_COORDINATE,
        )
        widths = (math.isqrt(self.budget) + 1) << (SPLITS_PER_COORDINATE - depths)
        return widths, np.cumprod(np.full(len(widths), _CELL_HASH_BASE))

    def middle_cells(
        self, left: np.ndarray, right: np.ndarray, splits: int
    ) -> np.ndarray:
        """Return the key of the cell containing each pair's midpoint. The pair is assigned to that cell."""
        widths, factors = self._grid(splits)
        return (
            (left[:, : len(widths)].astype(np.int64) + right[:, : len(widths)])
            // (2 * widths)
        ) @ factors

    def _near(
        self, points: np.ndarray, splits: int, region_splits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like `cells_near`, but return two keys per cell: its own and its enclosing region's in a coarser grid."""
        region_widths, _ = self._grid(region_splits)
        point_idx = np.arange(len(points))
        sq_dist = np.zeros(len(points), np.int64)
        keys = np.zeros((len(points), 2), np.int64)
        for coordinate, (width, factor) in enumerate(
            zip(*self._grid(splits), strict=True)
        ):
            in_region_grid = coordinate < len(region_widths)
            width_ratios = np.array(
                [1, region_widths[coordinate] // width if in_region_grid else 1]
            )
            factors = np.array([factor, factor if in_region_grid else 0])
            base_cell, offset = np.divmod(
                points[point_idx, coordinate].astype(np.int64), width
            )
            neighbor_sq_dist = sq_dist + np.minimum(offset, width - offset) ** 2
            is_near = 4 * neighbor_sq_dist <= self.budget
            cell_idx = np.concatenate(
                [base_cell, (base_cell + np.where(2 * offset < width, -1, 1))[is_near]]
            )
            keys = (
                np.concatenate([keys, keys[is_near]])
                + cell_idx[:, None] // width_ratios * factors
            )
            point_idx = np.concatenate([point_idx, point_idx[is_near]])
            sq_dist = np.concatenate([sq_dist, neighbor_sq_dist[is_near]])
        return point_idx, keys

    def cells_near(
        self, points: np.ndarray, splits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return point indices and cell keys, with one entry for every cell within half a radius of a point."""
        point_idx, keys = self._near(points, splits, 0)
        return point_idx, keys[:, 0]

    def cells_of_region(
        self, points: np.ndarray, splits: int, region_splits: int, region: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Iterate over the cells in a region (a cell of a coarser grid), each with the indices of its nearby points."""
        index_batches, key_batches = [], []
        for start in range(0, len(points), _POINT_BATCH_SIZE):
            point_idx, keys = self._near(
                points[start : start + _POINT_BATCH_SIZE], splits, region_splits
            )
            in_region = keys[:, 1] == region
            index_batches.append(start + point_idx[in_region])
            key_batches.append(keys[in_region, 0])
        point_idx = np.concatenate(index_batches)
        cell_keys = np.concatenate(key_batches)
        sort_order = np.argsort(cell_keys)
        unique_keys, starts = np.unique(cell_keys[sort_order], return_index=True)
        return zip(
            unique_keys.tolist(),
            np.split(point_idx[sort_order], starts)[1:],
            strict=True,
        )


@dataclass(frozen=True)
class Subspaces:
    """Blocks of at most ``block_size`` coordinates for a cosine threshold, after a rotation seeded by ``seed``."""

    min_cosine: float
    block_size: int
    seed: int

    def rotation(self, num_dims: int) -> np.ndarray:
        """Return a random orthogonal matrix. It spreads the variance evenly, so that every block is selective."""
        return np.linalg.qr(
            np.random.default_rng(self.seed).standard_normal((num_dims, num_dims))
        ).Q

    def points(self, vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
        """Normalize the vectors to ``UNIT_LENGTH``, rotate them and quantize them to integers."""
        vectors = rescale_vectors(vectors)
        return np.rint(
            vectors
            / np.linalg.norm(vectors, axis=1, keepdims=True)
            @ rotation
            * UNIT_LENGTH
        ).astype("<i2")

    def budget(self, num_dims: int) -> float:
        """Return an upper bound on a matching pair's squared distance. Rounding adds at most 1 to each difference."""
        return (
            UNIT_LENGTH * math.sqrt(2 - 2 * self.min_cosine) + math.sqrt(num_dims) + 1
        ) ** 2

    def blocks(self, num_dims: int) -> list[Block]:
        """Split ``num_dims`` coordinates into blocks, each with a proportional share of the distance budget."""
        budget = self.budget(num_dims)
        parts = np.array_split(
            np.arange(num_dims), math.ceil(num_dims / self.block_size)
        )
        return [
            Block(
                slice(part[0], part[-1] + 1), math.ceil(budget * len(part) / num_dims)
            )
            for part in parts
        ]
