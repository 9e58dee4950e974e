"""Damped Newton descent on the travel-time misfit of a block of events."""

import numpy as np

_STEP_SCALES = 4.0 ** np.arange(1, -9, -1)
_FINITE_DIFF_STEP_KM = 0.01
_FINITE_DIFF_OFFSETS = _FINITE_DIFF_STEP_KM * np.array(
    [[1, 0], [-1, 0], [0, 1], [0, -1]]
)
_MIN_IMPROVEMENT = 1e-10


def minimise_misfit(
    start: np.ndarray,
    stations: np.ndarray,
    travel_time: np.ndarray,
    speed: float,
    damping: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and cost of a local minimum of each event's damped misfit.

    ``start`` has the shape ``(events, 2)`` and ``stations`` ``(events, picks, 2)``. Each iteration
    moves to the lowest-cost candidate, so the cost never increases. Candidates are the Newton step
    at several scales, small offsets along each axis, and the nearest station, where the misfit is
    non-differentiable and sometimes minimal. An event converges when no candidate lowers its cost.
    """

    def compute_cost(points: np.ndarray, event_idx: np.ndarray) -> np.ndarray:
        offsets = points[:, :, None, :] - stations[event_idx, None, :, :]
        residuals = (
            travel_time[event_idx, None, :]
            - np.hypot(offsets[..., 0], offsets[..., 1]) / speed
        )
        return residuals.var(axis=2) * residuals.shape[2] + damping * (points**2).sum(
            axis=2
        )

    point = start.astype(float)
    active = np.arange(len(point))
    cost = compute_cost(point[:, None], active)[:, 0]
    while len(active):
        current = point[active, None]
        rows = np.arange(len(active))
        offsets = current - stations[active]
        distance = np.hypot(offsets[..., 0], offsets[..., 1])
        step = _newton_step(
            current[:, 0], offsets, distance, travel_time[active], speed, damping
        )
        nearest = stations[active, distance.argmin(axis=1), None]
        candidates = np.hstack(
            [
                current + _STEP_SCALES[:, None] * step[:, None],
                current + _FINITE_DIFF_OFFSETS,
                nearest,
            ]
        )
        costs = compute_cost(candidates, active)
        best = np.nan_to_num(costs, nan=np.inf).argmin(axis=1)
        improved = cost[active] - costs[rows, best] > _MIN_IMPROVEMENT * (
            1 + cost[active]
        )
        active = active[improved]
        rows = rows[improved]
        best = best[improved]
        point[active], cost[active] = candidates[rows, best], costs[rows, best]
    return point, cost


def _newton_step(point, offsets, distance, travel_time, speed, damping) -> np.ndarray:
    """Compute the Newton step, forcing positive Hessian eigenvalues to get a descent direction."""
    distance = np.maximum(distance, 1e-9)
    direction = offsets / distance[..., None]
    residuals = travel_time - distance / speed
    residuals -= residuals.mean(axis=1, keepdims=True)
    jacobian = (direction.mean(axis=1, keepdims=True) - direction) / speed
    perpendicular = direction[..., ::-1] * [1, -1]
    gradient = np.einsum("ep,epi->ei", residuals, jacobian) + damping * point
    hessian = (
        np.einsum("epi,epj->eij", jacobian, jacobian)
        - np.einsum(
            "ep,epi,epj->eij",
            residuals / (speed * distance),
            perpendicular,
            perpendicular,
        )
        + damping * np.eye(2)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(np.nan_to_num(hessian))
    coefficients = np.einsum("eia,ei->ea", eigenvectors, gradient) / np.maximum(
        np.abs(eigenvalues), 1e-6
    )
    return -np.einsum("eia,ea->ei", eigenvectors, coefficients)
