"""Divide-and-conquer test for whether two point sets lie within a given distance, without comparing every pair.

Each step prunes the points that are too far from the other set, splits the wider set in half and searches both halves.
Pruning uses the other set's bounding box and a projection onto the line between the two sets' means. That line is
nearly perpendicular to two facing surfaces, so it separates them even while the subsets are much wider than the
margin by which their gap exceeds the distance.
"""

import numpy as np

from placewise.plans.arrays import centre_distances

# Up to this many pairs, brute force is faster than splitting further.
BRUTE_FORCE_MAX_PAIRS = 2_048

_TOLERANCE = 1e-9


def come_within(a: np.ndarray, b: np.ndarray, distance: float) -> tuple[bool, int]:
    """Return whether any row of `a` is within `distance` of a row of `b`, and the number of points and pairs tested."""
    stack, n_tests = [(a, b)], 0
    while stack:
        a, b = stack.pop()
        n_tests += len(a) + len(b)
        if not len(a := _filter_within_distance(a, b, distance)) or not len(
            b := _filter_within_distance(b, a, distance)
        ):
            continue
        if len(a) * len(b) <= BRUTE_FORCE_MAX_PAIRS or min(len(a), len(b)) == 1:
            n_tests += len(a) * len(b)
            if np.sqrt(centre_distances(a, b).min()) <= distance:
                return True, n_tests
            continue
        narrow, wide = sorted((a, b), key=lambda points: np.ptp(points, axis=0).max())
        split_coords = wide[:, np.ptp(wide, axis=0).argmax()]
        halves = np.split(
            wide[np.argpartition(split_coords, len(wide) // 2)], [len(wide) // 2]
        )
        halves.sort(
            key=lambda half: -np.square(half.mean(axis=0) - narrow.mean(axis=0)).sum()
        )
        stack += [(half, narrow) for half in halves]
    return False, n_tests


def _filter_within_distance(
    points: np.ndarray, others: np.ndarray, distance: float
) -> np.ndarray:
    bbox_dist = np.linalg.norm(
        points - np.clip(points, others.min(axis=0), others.max(axis=0)), axis=1
    )
    shifted_points = points - others[0]
    shifted_others = others - others[0]
    direction = shifted_points.mean(axis=0) - shifted_others.mean(axis=0)
    projected_gap = shifted_points @ direction - (shifted_others @ direction).max()
    max_dist = distance * (1 + _TOLERANCE)
    return points[
        (bbox_dist <= max_dist)
        & (projected_gap <= max_dist * np.linalg.norm(direction))
    ]
