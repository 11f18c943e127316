"""K-means assignment with k-d tree pruning (Kanungo et al., "An efficient k-means clustering algorithm", 2002).

Points are stored once in k-d tree order, so each leaf of consecutive points has a small bounding box. A centre is
pruned for a leaf if another centre is closer everywhere in that box. A leaf with one remaining candidate is assigned
in bulk, using precomputed sums shared by all models in a pass. In other leaves, point distances are computed only
for the remaining candidates. Point order affects pruning efficiency but never the assignments.
"""

import numpy as np

from placewise.plans.arrays import centre_distances

LEAF_SIZE = 16

# Larger than any rounding error, so near ties are always resolved by per-point distances.
_MARGIN = 1e-9


def compute_kd_order(vectors: np.ndarray) -> np.ndarray:
    """Return the indices that sort vectors into k-d tree leaf order, splitting nodes on the axis of greatest spread."""
    order = np.arange(len(vectors))
    leaf_ids = np.arange(len(vectors)) // LEAF_SIZE
    for height in range(int(leaf_ids[-1]).bit_length(), 0, -1):
        node_ids = leaf_ids >> height
        node_starts = np.arange(0, len(vectors), LEAF_SIZE << height)
        ordered = vectors[order]
        means = np.add.reduceat(ordered, node_starts) / np.bincount(node_ids)[:, None]
        split_axes = np.add.reduceat(
            np.abs(ordered - means[node_ids]), node_starts
        ).argmax(axis=1)
        order = order[np.lexsort((vectors[order, split_axes[node_ids]], node_ids))]
    return order


class KDTreeLeaves:
    """Weighted points in leaves of `LEAF_SIZE`. `evaluations` counts point and leaf distance computations so far."""

    def __init__(self, vectors: np.ndarray, weights: np.ndarray):
        padding = (0, -len(vectors) % LEAF_SIZE)
        self.evaluations = 0
        self.coordinates = np.array(
            [np.pad(axis, padding, "edge").reshape(-1, LEAF_SIZE) for axis in vectors.T]
        )
        self.weights = np.pad(weights, padding).reshape(-1, LEAF_SIZE)
        low = self.coordinates.min(axis=2)
        high = self.coordinates.max(axis=2)
        self.middles = (low + high) / 2
        self.sides = 2 * np.maximum(high - self.middles, self.middles - low)
        self.squared_diagonals = np.square(self.sides).sum(axis=0)

        # Sum relative to each leaf's highest-weight point to avoid catastrophic cancellation.
        self.origins = self.coordinates[
            :, np.arange(len(self.weights)), self.weights.argmax(axis=1)
        ].copy()
        offsets = self.coordinates - self.origins[:, :, None]
        self.sizes, self.shifts = self.weights.sum(axis=1), (
            offsets * self.weights
        ).sum(axis=2)
        self.scatters = (np.square(offsets).sum(axis=0) * self.weights).sum(axis=1)

    def assignment_totals(self, centres: np.ndarray) -> np.ndarray:
        """Return `compute_cluster_totals` for the nearest-centre assignment. Ties go to the first centre."""
        nearest, is_candidate = self._candidates(centres)
        has_single_candidate = is_candidate.sum(axis=0) == 1
        origin_offsets = self.origins - centres.T.take(nearest, axis=1)
        offset_sums = self.shifts + self.sizes * origin_offsets
        inertias = self.scatters + ((self.shifts + offset_sums) * origin_offsets).sum(
            axis=0
        )
        sums = [
            np.bincount(nearest, terms * has_single_candidate, len(centres))
            for terms in (*offset_sums, self.sizes)
        ]
        bulk_totals = np.append(inertias @ has_single_candidate, np.stack(sums, axis=1))
        return bulk_totals + self._site_by_site(
            centres, is_candidate & ~has_single_candidate
        )

    def _candidates(self, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the centre nearest each leaf's midpoint and a mask of candidate centres.

        A centre is pruned if it is farther than that nearest centre even at its most favourable bounding box corner.
        """
        midpoint_distances = centre_distances(self.middles.T, centres)
        nearest = midpoint_distances.argmin(axis=0)
        max_gain = np.einsum(
            "cdb,db->cb",
            np.abs(centres[:, :, None] - centres.T.take(nearest, axis=1)),
            self.sides,
        )
        self.evaluations += 2 * midpoint_distances.size - len(nearest)
        distance_gap = midpoint_distances - midpoint_distances.min(axis=0)
        return nearest, distance_gap <= max_gain + _MARGIN * (
            midpoint_distances + self.squared_diagonals
        )

    def _site_by_site(
        self, centres: np.ndarray, is_candidate: np.ndarray
    ) -> np.ndarray:
        min_squared_distances = np.full(self.weights.shape, np.inf)
        centre_results = []
        for centre, leaf_ids in zip(centres, map(np.flatnonzero, is_candidate)):
            offsets = self.coordinates.take(leaf_ids, axis=1).reshape(len(centre), -1)
            offsets -= centre[:, None]
            squared_distances = np.square(offsets).sum(axis=0).reshape(-1, LEAF_SIZE)
            min_squared_distances[leaf_ids] = np.minimum(
                min_squared_distances.take(leaf_ids, axis=0), squared_distances
            )
            centre_results.append((leaf_ids, offsets, squared_distances))
            self.evaluations += squared_distances.size

        inertia = 0.0
        sums = []
        unassigned_weights = self.weights.copy()
        for leaf_ids, offsets, squared_distances in centre_results:
            weights = unassigned_weights.take(leaf_ids, axis=0)
            assigned_weights = weights * (
                squared_distances == min_squared_distances.take(leaf_ids, axis=0)
            )
            unassigned_weights[leaf_ids] = weights - assigned_weights
            inertia += np.vdot(squared_distances, assigned_weights)
            sums += [*offsets @ assigned_weights.ravel(), assigned_weights.sum()]
        return np.array([inertia, *sums])


def compute_cluster_totals(
    centres: np.ndarray, labels: np.ndarray, vectors: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return a flat array of the inertia followed by each cluster's weighted offset sums and size.

    Offsets are relative to the cluster's centre to avoid catastrophic cancellation.
    """
    offsets = vectors.T - centres.T.take(labels, axis=1)
    sums = np.stack(
        [
            np.bincount(labels, terms, len(centres))
            for terms in (*(offsets * weights), weights)
        ],
        axis=1,
    )
    return np.append(np.square(offsets).sum(axis=0) @ weights, sums)
