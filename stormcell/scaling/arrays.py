"""NumPy routines that run inside Spark tasks on bounded-size chunks of data."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_PAIRS_PER_BATCH = 1 << 16
_ROUNDING_TOLERANCE = 1e-12


def connected_components(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of a (2, n) edge array and the minimum node ID in each node's component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
    return nodes, nodes[root]


def find_nearest_indices(positions: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of the nearest target for each (latitude, longitude) row. Ties go to the lowest index.

    Positions are bisected until each batch has few enough position-target pairs. By the triangle inequality,
    each batch can prune targets that are much farther from its centre than the nearest one.
    """
    points = _unit_vectors(positions)
    target_points = _unit_vectors(targets)
    nearest = np.empty(len(positions), dtype=np.int64)
    stack = [(np.arange(len(positions)), np.arange(len(targets)))]
    while stack:
        rows, candidates = stack.pop()
        box_min = points[rows].min(axis=0)
        box_max = points[rows].max(axis=0)
        centre_distances = np.linalg.norm(
            target_points[candidates] - (box_min + box_max) / 2, axis=1
        )
        candidates = candidates[
            centre_distances
            <= centre_distances.min()
            + np.linalg.norm(box_max - box_min)
            + _ROUNDING_TOLERANCE
        ]
        if len(rows) > 1 and len(rows) * len(candidates) > _MAX_PAIRS_PER_BATCH:
            sorted_by_longest_axis = rows[
                np.argsort(points[rows, np.argmax(box_max - box_min)])
            ]
            stack += [
                (half, candidates) for half in np.array_split(sorted_by_longest_axis, 2)
            ]
            continue
        # Cosine similarity is cheap but too imprecise for near ties, so resolve those with the haversine.
        cosines = points[rows] @ target_points[candidates].T
        row, column = np.nonzero(
            cosines >= cosines.max(axis=1, keepdims=True) - _ROUNDING_TOLERANCE
        )
        haversines = np.full(cosines.shape, np.inf)
        haversines[row, column] = _haversines(
            positions[rows[row]], targets[candidates[column]]
        )
        nearest[rows] = candidates[haversines.argmin(axis=1)]
    return nearest


def find_nearest_available(queries: pa.Table, targets: pa.Table) -> np.ndarray:
    """Return the index of the nearest available target for each ``position`` and ``instant``, or -1 if all are down.

    Each target has a ``position`` and a ``down`` list of sorted, alternating outage start and end times.
    Ties go to the lowest index.
    """
    nearest = np.full(len(queries), -1)
    instants = queries["instant"].to_numpy()
    positions, position_indices = np.unique(
        _extract_coordinates(queries), axis=0, return_inverse=True
    )
    rows_by_position = np.split(
        np.argsort(position_indices), np.cumsum(np.bincount(position_indices))
    )
    target_positions = _extract_coordinates(targets)
    transitions = [
        np.array(times or [], np.int64) for times in targets["down"].to_pylist()
    ]
    for position, unmatched in zip(positions, rows_by_position):
        for target in np.argsort(
            _haversines(position[None], target_positions), kind="stable"
        ):
            is_down = (
                np.searchsorted(transitions[target], instants[unmatched], side="right")
                % 2
                == 1
            )
            nearest[unmatched[~is_down]] = target
            if not len(unmatched := unmatched[is_down]):
                break
    return nearest


def _extract_coordinates(table: pa.Table) -> np.ndarray:
    return np.column_stack(
        [coordinate.to_numpy() for coordinate in table["position"].flatten()]
    )


def _unit_vectors(positions: np.ndarray) -> np.ndarray:
    latitude, longitude = np.radians(positions).T
    cos_latitude = np.cos(latitude)
    return np.column_stack(
        [
            cos_latitude * np.cos(longitude),
            cos_latitude * np.sin(longitude),
            np.sin(latitude),
        ]
    )


def _haversines(origins: np.ndarray, targets: np.ndarray) -> np.ndarray:
    sin_half_dlat, sin_half_dlon = np.sin(np.radians(targets - origins) / 2).T
    return (
        sin_half_dlat * sin_half_dlat
        + np.cos(np.radians(origins[:, 0]))
        * np.cos(np.radians(targets[:, 0]))
        * sin_half_dlon
        * sin_half_dlon
    )
