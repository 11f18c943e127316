"""Ball trees that bound the sum of distances from a query point to all points in a cluster.

Each cluster of a fitted model has its own tree. The structure is built from a sample, but node statistics are then
aggregated over every point, so the bounds hold for the full dataset regardless of the sample.

A ball's radius gives lower and upper limits on the squared distances from a query to its points, and the first four
moments of those distances follow exactly from the ball's moments. Among all distributions with that range and those
moments, the mean square root is minimized by a three-point distribution that includes the lower limit, and maximized
by one that includes the upper limit (the Markov-Krein theorem). The gap between the two scales roughly as
(radius / distance) ** 5, so few nodes need to be expanded.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import comb

import numpy as np

from placewise.plans.arrays import centre_distances

# Keep batches small enough to fit in the CPU cache.
MAX_PRODUCTS_PER_BATCH = 2**16
MAX_BOUNDS_PER_BATCH = 2**14

# Minimum number of queries per pair of terms that justifies precomputing a node's polynomials.
PROBES_PER_PAIR = 3
MAX_DETOUR = 50


@dataclass(frozen=True)
class Branching:
    """The tree structure for a fitted model. Node c is the root of cluster c, the points nearest to `centres[c]`.

    `children` holds the index of each node's left child, or 0 for a leaf. Points above the node's pivot on its split
    axis go to the right child, which has the next index.
    """

    centres: np.ndarray
    clusters: np.ndarray
    pivots: np.ndarray
    axes: np.ndarray
    children: np.ndarray

    @classmethod
    def over(
        cls,
        sample: np.ndarray,
        weights: np.ndarray,
        centres: np.ndarray,
        max_splits: int,
    ) -> "Branching":
        """Split up to `max_splits` nodes at their means, taking the most dispersed half of the leaves in each round."""
        k, nodes = len(centres), centre_distances(sample, centres).argmin(axis=0)
        clusters, axes, children = np.zeros((3, k + 2 * max_splits), np.int64)
        pivots, n_nodes = np.zeros((len(clusters), centres.shape[1])), k
        clusters[:k], pivots[:k] = range(k), centres

        def sum_by_node(values: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [
                    np.bincount(nodes, weights * column, len(pivots))
                    for column in values.T
                ]
            )

        while True:
            sizes = np.bincount(nodes, weights, len(pivots))
            pivots += (
                sum_by_node(sample - pivots[nodes]) / np.maximum(sizes, 1)[:, None]
            )
            offsets = sample - pivots[nodes]
            scatter = sum_by_node(np.square(offsets))
            axes[sizes > 0] = scatter[sizes > 0].argmax(axis=1)
            is_above = offsets[np.arange(len(nodes)), axes[nodes]] > 0
            splittable = np.flatnonzero(
                sum_by_node(np.column_stack([is_above, ~is_above])).all(axis=1)
            )
            dispersion = sizes[splittable] * scatter[splittable].sum(axis=1)
            parents = splittable[
                np.argsort(-dispersion)[
                    : min(len(splittable) + 1, len(pivots) - n_nodes) // 2
                ]
            ]
            if not len(parents):
                return cls(
                    centres,
                    clusters[:n_nodes],
                    pivots[:n_nodes],
                    axes[:n_nodes],
                    children[:n_nodes],
                )
            new_nodes = slice(n_nodes, n_nodes + 2 * len(parents))
            children[parents], n_nodes = (
                range(new_nodes.start, new_nodes.stop, 2),
                new_nodes.stop,
            )
            clusters[new_nodes], pivots[new_nodes] = clusters[parents].repeat(
                2
            ), pivots[parents].repeat(2, axis=0)
            nodes = np.where(children[nodes] > 0, children[nodes] + is_above, nodes)

    def descend(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse the trees level by level, yielding the row indices that reach each depth and their nodes."""
        rows, nodes = np.arange(len(vectors)), centre_distances(
            vectors, self.centres
        ).argmin(axis=0)
        while len(rows):
            yield rows, nodes
            rows, nodes = (
                indices[self.children[nodes] > 0] for indices in (rows, nodes)
            )
            axes = self.axes[nodes]
            nodes = self.children[nodes] + (
                vectors[rows, axes] > self.pivots[nodes, axes]
            )

    def measure(
        self, vectors: np.ndarray, weights: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each non-empty node with its statistics: the squared radius, followed by the moments.

        The moments are weighted sums of the products of any four terms, where the terms are 1, the coordinates of the
        offset from the pivot, and that offset's squared norm.
        """
        i, j = np.triu_indices(vectors.shape[1] + 2)
        _, unique_idx = np.unique(_moment_indices(vectors.shape[1]), return_index=True)
        for rows, nodes in self.descend(vectors):
            rows = rows[np.argsort(nodes)]
            nodes = np.sort(nodes)
            offsets = (vectors[rows] - self.pivots[nodes]).T
            terms = np.vstack(
                [np.ones(len(rows)), offsets, np.square(offsets).sum(axis=0)]
            )
            products = (terms * np.sqrt(weights[rows]))[i] * terms[j]
            for start, end in pairwise(
                np.flatnonzero(np.diff(nodes, prepend=-1, append=-1))
            ):
                block = products[:, start:end]
                yield int(nodes[start]), np.append(
                    terms[-1, start:end].max(), (block @ block.T).take(unique_idx)
                )

    def neighbourhoods(
        self, vectors: np.ndarray, max_size: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (cluster, row indices) for groups of up to `max_size` vectors adjacent in that cluster's tree."""
        (_, clusters), *lower_levels = self.descend(vectors)
        sort_keys = clusters.astype(float)
        for depth, (rows, nodes) in enumerate(lower_levels, start=2):
            sort_keys[rows] += (nodes - len(self.centres)) % 2 / 2**depth
        for cluster, rows in enumerate(
            np.split(np.argsort(sort_keys), np.cumsum(np.bincount(clusters)))
        ):
            if len(rows):
                yield from (
                    (cluster, group)
                    for group in np.array_split(rows, -(-len(rows) // max_size))
                )


@dataclass(frozen=True)
class BallTrees:
    """A tree structure with per-node point counts (`sizes`), `radii` and averaged `moments`.

    Each distinct moment is stored once, which takes a quarter of the memory of the full moment matrix. `places` holds
    the indices that expand a node's moments into that matrix.
    """

    branching: Branching
    sizes: np.ndarray
    radii: np.ndarray
    moments: np.ndarray
    places: np.ndarray

    @classmethod
    def of(
        cls, branching: Branching, nodes: np.ndarray, node_stats: np.ndarray
    ) -> "BallTrees":
        """Build the trees from statistics aggregated over all sites, with one row for each of the non-empty `nodes`."""
        n_nodes, dimensions = branching.pivots.shape
        sizes = np.zeros(n_nodes)
        radii = np.zeros(n_nodes)
        moments = np.zeros((n_nodes, node_stats.shape[1] - 1))
        sizes[nodes], radii[nodes] = node_stats[:, 1], np.sqrt(node_stats[:, 0])
        moments[nodes] = node_stats[:, 1:] / node_stats[:, 1:2]
        return cls(branching, sizes, radii, moments, _moment_indices(dimensions))

    def roots(self) -> np.ndarray:
        """Return the root nodes of the non-empty clusters."""
        return np.flatnonzero(self.sizes[: len(self.branching.centres)])

    def opened(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of the given internal `nodes`."""
        return (self.branching.children[nodes, None] + [0, 1]).ravel()

    def huddles(
        self, vectors: np.ndarray, weights: np.ndarray, width_ratio: float
    ) -> tuple[np.ndarray, ...]:
        """Group nearby sites into small balls and return each ball's representative site, total weight and radius.

        Each ball lies within one cluster and is no wider than `width_ratio` times its members' distance from the mean
        of any other cluster.
        """
        roots = self.roots()
        means = (
            self.branching.pivots[roots]
            + self.moments[roots][:, self.places[0, 1 : vectors.shape[1] + 1]]
        )
        clusters = centre_distances(vectors, self.branching.centres).argmin(axis=0)
        other_sq_dist = np.where(
            roots[:, None] == clusters, np.inf, centre_distances(vectors, means)
        ).min(axis=0)
        # Round cell widths down to powers of two, so that neighbouring sites share the same grid.
        _, levels = np.frexp(
            np.clip(
                width_ratio * np.sqrt(other_sq_dist / vectors.shape[1]), 1e-100, 1e100
            )
        )
        cells = np.vstack([np.floor(np.ldexp(vectors.T, 1 - levels)), levels, clusters])

        order = np.lexsort(cells)
        is_first = np.append(True, np.diff(cells[:, order]).any(axis=0))
        starts = np.flatnonzero(is_first)
        sorted_vectors = vectors[order]
        distances = np.linalg.norm(
            sorted_vectors - sorted_vectors[starts][np.cumsum(is_first) - 1], axis=1
        )
        return (
            sorted_vectors[starts],
            np.add.reduceat(weights[order], starts),
            np.maximum.reduceat(distances, starts),
        )

    def distance_sums(self, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Return, per node, the lower and upper bounds on the sum of distances from each query to the node's points."""
        if len(queries) < PROBES_PER_PAIR * len(self.places):
            return self._sums_one_by_one(nodes, queries)
        sums, is_imprecise = self._sums_by_polynomials(nodes, queries)
        if is_imprecise.any():
            sums[is_imprecise] = self._sums_one_by_one(nodes[is_imprecise], queries)
        return sums

    def _sums_one_by_one(self, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
        step = max(MAX_PRODUCTS_PER_BATCH // (len(queries) * len(self.places)), 1)
        parts = [
            self._squared_distances(nodes[start : start + step], queries)
            for start in range(0, len(nodes), step)
        ]
        return self._sums(nodes, *np.concatenate(parts, axis=1))

    def _sums_by_polynomials(
        self, nodes: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute `distance_sums` by matrix products, flagging nodes whose bounds the rounding margin may have widened.

        The central moments are polynomials in a query's offset from a common origin, so all nodes share its monomials.
        Catastrophic cancellation occurs when the path via that origin is much longer than the direct distance.
        """
        origin = np.median(queries, axis=0)
        pivots = self.branching.pivots[nodes]
        groups = np.array_split(
            nodes,
            min(
                -(-len(nodes) * self.places.size // MAX_PRODUCTS_PER_BATCH), len(nodes)
            ),
        )
        polynomials = [
            np.vstack(coeffs)
            for coeffs in zip(*(self._polynomials(group, origin) for group in groups))
        ]
        means = self.moments[nodes[:, None], self.places[0, 1 : len(origin) + 2]]
        rounding_margin = np.multiply.outer(
            [2e-12, -2e-12], self.moments[nodes[:, None], self.places[0, -1]]
        )
        origin_dist = np.linalg.norm(pivots - origin, axis=1, keepdims=True)
        mean_correction = means[:, -1:] + 2 * (means[:, :-1] * (pivots - origin)).sum(
            axis=1, keepdims=True
        )

        sums = np.empty((len(nodes), 2, len(queries)))
        is_imprecise = np.zeros(len(nodes), bool)
        step = max(
            min(
                MAX_BOUNDS_PER_BATCH // len(nodes),
                MAX_PRODUCTS_PER_BATCH // polynomials[-1].shape[1],
            ),
            16,
        )
        for start in range(0, len(queries), step):
            batch = np.asfortranarray(queries[start : start + step])
            offsets = (batch - origin).T
            pivot_sq_dist = centre_distances(batch, pivots)
            mean = pivot_sq_dist + mean_correction - 2 * means[:, :-1] @ offsets
            m2, m3, m4 = map(np.matmul, polynomials, _monomials(offsets))
            sq_dist_via_origin = np.square(
                origin_dist + np.linalg.norm(offsets, axis=0)
            )
            is_imprecise |= (sq_dist_via_origin > MAX_DETOUR**2 * mean).any(axis=1)
            m4 = m4 + rounding_margin * np.square(sq_dist_via_origin)
            sums[:, :, start : start + step] = self._sums(
                nodes, pivot_sq_dist, mean, m2, m3, m4
            )
        return sums, is_imprecise

    def _polynomials(self, nodes: np.ndarray, origin: np.ndarray) -> list[np.ndarray]:
        """Return per-node coefficients of `_monomials` about `origin` for the 2nd, 3rd and 4th central moments."""
        moments = self.moments[nodes].take(self.places, axis=1)
        n_terms = len(origin) + 2
        # Change of basis to 1, the squared distance from the origin and its gradient, the last two mean-centred.
        basis = np.zeros((len(nodes), n_terms, n_terms))
        axes = np.arange(1, n_terms - 1)
        basis[:, 1:-1, 1] = -2 * (origin - self.branching.pivots[nodes])
        basis[:, -1, 1], basis[:, axes, axes + 1] = 1, -2
        basis[:, :1] = np.eye(1, n_terms) - moments[:, :1, 1:n_terms] @ basis[:, 1:]

        i, j = np.triu_indices(n_terms)
        multiplicity = 2.0 - (i == j)
        left = basis.take(i, axis=2)
        right = basis.take(j, axis=2)
        pair_basis = (left[:, i] * right[:, j] + left[:, j] * right[:, i]) * (
            multiplicity[:, None] / 2
        )
        unique_idx = np.empty(self.moments.shape[1], np.int64)
        unique_idx[self.places.ravel()] = np.arange(self.places.size)
        coeffs = (
            (pair_basis.swapaxes(1, 2) @ moments @ pair_basis)
            .reshape(len(nodes), -1)
            .take(unique_idx, axis=1)
        )
        coeffs *= np.bincount(
            self.places.ravel(), np.outer(multiplicity, multiplicity).ravel()
        )
        return [
            coeffs[:, comb(n_terms + n - 2, n - 1) : comb(n_terms + n - 1, n)]
            / comb(4, n)
            for n in (2, 3, 4)
        ]

    def _sums(
        self,
        nodes: np.ndarray,
        pivot_sq_dist: np.ndarray,
        mean: np.ndarray,
        *central_moments: np.ndarray
    ) -> np.ndarray:
        limits = np.maximum(
            np.sqrt(pivot_sq_dist)
            + np.array([-1, 1])[:, None, None] * self.radii[nodes, None],
            0,
        )
        return (
            _mean_sqrt_bounds(limits, mean, *central_moments) * self.sizes[nodes, None]
        ).swapaxes(0, 1)

    def _squared_distances(self, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Return squared-distance statistics for each node and query.

        These are the squared distance to the pivot, then the mean and the 2nd to 4th central moments of the squared
        distances to the node's points. A point's deviation from that mean is linear in the terms whose moments are
        stored.
        """
        moments = self.moments[nodes].take(self.places, axis=1)
        n_terms = queries.shape[1] + 2
        offsets = queries.T - self.branching.pivots[nodes, :, None]
        linear = np.ones((len(nodes), n_terms, len(queries)))
        linear[:, 1:-1] = -2 * offsets
        linear[:, :1] = -moments[:, :1, 1:n_terms] @ linear[:, 1:]
        quadratic = np.empty((len(nodes), moments.shape[1], len(queries)))
        start = 0
        for term in range(n_terms):
            np.multiply(
                2 * linear[:, term, None],
                linear[:, term:],
                out=quadratic[:, start : start + n_terms - term],
            )
            quadratic[:, start] /= 2
            start += n_terms - term
        cross_moments = moments @ quadratic
        pivot_sq_dist = np.einsum("ndp,ndp->np", offsets, offsets)
        m3, m4 = (
            np.einsum("ntp,ntp->np", cross_moments[:, : coeffs.shape[1]], coeffs)
            for coeffs in (linear, quadratic)
        )
        return np.array(
            [pivot_sq_dist, pivot_sq_dist - linear[:, 0], cross_moments[:, 0], m3, m4]
        )


def merge_node_stats(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge a node's statistics from two sets of sites."""
    return np.append(max(left[0], right[0]), left[1:] + right[1:])


def estimate_tree_bytes(n_clusters: int, n_splits: int, dimensions: int) -> int:
    """Return an upper bound on the size in bytes of one model's `BallTrees`."""
    values_per_node = comb(dimensions + 5, 4) + 2 * dimensions + 5
    index_size = comb(dimensions + 3, 2) ** 2
    return 8 * ((n_clusters + 2 * n_splits) * values_per_node + index_size)


def max_splits_for_size(max_bytes: int, n_clusters: int, dimensions: int) -> int:
    """Return the most splits that keep one model's `BallTrees` within `max_bytes`; negative if the roots exceed it."""
    root_bytes = estimate_tree_bytes(n_clusters, 0, dimensions)
    return (max_bytes - root_bytes) // (
        estimate_tree_bytes(n_clusters, 1, dimensions) - root_bytes
    )


def _moment_indices(dimensions: int) -> np.ndarray:
    """Return the moment index for every two pairs of terms. All pairings of the same four terms share an index."""
    i, j = np.triu_indices(dimensions + 2)
    quadruples = np.sort(np.broadcast_arrays(i[:, None], j[:, None], i, j), axis=0)
    _, indices = np.unique(
        np.ravel_multi_index(tuple(quadruples), [dimensions + 2] * 4),
        return_inverse=True,
    )
    return indices.reshape(len(i), -1)


def _monomials(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the monomials in the rows of `offsets` up to degree 2, then 3, then 4, in the same order as the moments."""
    products = factors = np.vstack([np.ones(offsets.shape[1]), offsets])
    for degree in (1, 2, 3):
        tail_sizes = (
            comb(n_remaining + degree - 1, degree)
            for n_remaining in range(len(factors), 0, -1)
        )
        products = np.concatenate(
            [factor * products[-size:] for factor, size in zip(factors, tail_sizes)]
        )
        yield products


def _mean_sqrt_bounds(
    limits: np.ndarray, mean: np.ndarray, *central_moments: np.ndarray
) -> np.ndarray:
    """Return lower and upper bounds on E[sqrt(X)], given the moments of X and the two `limits` on sqrt(X).

    Each bound is the mean of the quartic that interpolates the square root at one limit and is tangent to it at two
    quadrature nodes. The quartic stays on one side of the square root wherever those nodes lie, so imprecise nodes
    only loosen the bound.
    """
    (m2, m3, m4), radau_nodes = central_moments, _gauss_radau_nodes(
        np.square(limits), mean, *central_moments
    )
    (a, b), (offset_a, offset_b) = np.sqrt(radau_nodes), radau_nodes - mean
    # Means of the Newton basis polynomials, to be multiplied by the divided differences of the square root.
    quadratic = m2 + offset_b**2
    partial_cubic = m3 - 2 * offset_b * m2
    cubic = partial_cubic - offset_a * quadratic
    quartic = (
        m4 - offset_b * (2 * m3 - offset_b * m2) - offset_a * (partial_cubic + cubic)
    )
    # The last term amplifies rounding errors when both nodes are near zero, so add a margin to both bounds.
    quartic += np.array([1e-13, -1e-13])[:, None, None] * (
        np.abs(m4) + np.square(np.square(mean))
    )
    total, product = a + b, a * b
    higher_order = (
        cubic
        - quartic
        * ((total + limits) ** 2 + product)
        / ((a + limits) * (b + limits)) ** 2
    )
    bounds = b - (offset_b + (quadratic - higher_order / (a * total)) / total**2) / (
        2 * b
    )
    return np.clip(bounds, limits[0], np.sqrt(np.maximum(mean, 0)))


def _gauss_radau_nodes(
    endpoints: np.ndarray, mean: np.ndarray, *central_moments: np.ndarray
) -> np.ndarray:
    """Return the two free Gauss-Radau nodes that match the given moments, with each of `endpoints` as the fixed one."""
    (m2, m3, m4), (lower, upper) = central_moments, endpoints
    eps = 1e-12 * upper + 1e-80
    mean_offset = np.array(
        [np.maximum(mean - lower, eps), np.minimum(mean - upper, -eps)]
    )
    shift = m2 / mean_offset
    weighted_m2 = m2 + m3 / mean_offset
    weighted_m3 = m3 + m4 / mean_offset
    variance = np.maximum(weighted_m2 - shift**2, 1e-9 * np.abs(weighted_m2) + eps**2)
    skew = (weighted_m3 - shift * (3 * weighted_m2 - 2 * shift**2)) / variance
    half_gap = np.sqrt(skew**2 / 4 + variance)
    centre = mean + shift + skew / 2
    return np.maximum(
        np.minimum([centre - half_gap, centre + half_gap], upper),
        np.maximum(lower, 1e-5 * mean) + eps,
    )
