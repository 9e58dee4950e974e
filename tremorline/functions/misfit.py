"""Vectorised travel-time misfit calculations, run inside Spark tasks on blocks of events.

Pick values have the shape ``(events, picks)``, residuals ``(events, picks, nodes)`` and misfit
surfaces ``(events, nodes)``.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Misfits within this tolerance (in seconds squared) are tied. Ties resolve to the first node in
# grid order.
TIE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Grid:
    """Square grid of candidate epicentres centred on a point, ordered by ``y``, then ``x``.

    Attributes:
        reach: The number of nodes on each side of the centre.
        step_km: The distance between neighbouring nodes.
    """

    reach: int = 10
    step_km: float = 1.0

    @cached_property
    def _nodes(self) -> np.ndarray:
        row, column = np.divmod(np.arange(self.size), 2 * self.reach + 1)
        return (np.stack([column, row]) - self.reach) * float(self.step_km)

    @property
    def size(self) -> int:
        """The number of nodes."""
        return (2 * self.reach + 1) ** 2

    @property
    def edge_km(self) -> float:
        """The offset of the outermost nodes."""
        return self.reach * self.step_km

    def offsets(self, nodes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Return ``x`` and ``y`` in km for the given node indices (default: all nodes)."""
        return tuple(self._nodes if nodes is None else self._nodes[:, nodes])

    def on_edge(self, nodes: np.ndarray | None = None) -> np.ndarray:
        """Check whether the nodes at the given indices lie on the grid boundary."""
        return np.abs(self.offsets(nodes)).max(axis=0) == self.edge_km

    def squared_distances(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return squared distances from stations at ``(x, y)`` to each node, on a new last axis."""
        east = x[..., None] - self._nodes[0]
        north = y[..., None] - self._nodes[1]
        return np.add(np.square(east, out=east), np.square(north, out=north), out=east)

    def ray_lengths(self, x: np.ndarray, y: np.ndarray, depth_km: float) -> np.ndarray:
        """Return straight-ray lengths from stations at ``(x, y)`` to each node at ``depth_km``."""
        return np.sqrt(self.squared_distances(x, y) + depth_km**2)

    def residuals(
        self,
        x: np.ndarray,
        y: np.ndarray,
        travel_time: np.ndarray,
        speed: float | np.ndarray,
    ) -> np.ndarray:
        """Return observed minus modelled travel time for every pick at every node."""
        values = self.squared_distances(x, y)
        np.sqrt(values, out=values)
        values *= -1 / speed
        values += travel_time[..., None]
        return values


def weighted_sum(values: np.ndarray, weight: np.ndarray | None = None) -> np.ndarray:
    """Sum over the pick axis, applying weights if given."""
    return (
        values.sum(axis=1)
        if weight is None
        else np.einsum("ep,epn->en", weight, values)
    )


def sum_squared_residuals(
    residuals: np.ndarray, shift: np.ndarray, weight: np.ndarray | None = None
) -> np.ndarray:
    """Sum the squared residuals over picks after subtracting the origin-time shift."""
    corrected = residuals - shift[:, None, :]
    return weighted_sum(np.square(corrected, out=corrected), weight)


def least_squares(
    residuals: np.ndarray, weight: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's least-squares misfit and the origin-time shift that achieves it."""
    total_weight = (
        residuals.shape[1] if weight is None else weight.sum(axis=1, keepdims=True)
    )
    shift = weighted_sum(residuals, weight) / total_weight
    return sum_squared_residuals(residuals, shift, weight), shift


def argmin_with_tolerance(
    misfit: np.ndarray, tolerance: float = TIE_TOLERANCE
) -> np.ndarray:
    """Return the first index on the last axis with a misfit within ``tolerance`` of the minimum."""
    return (misfit <= misfit.min(axis=-1, keepdims=True) + tolerance).argmax(axis=-1)


def value_at(surface: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the surface value at each event's node index."""
    return surface[np.arange(len(nodes)), nodes]
