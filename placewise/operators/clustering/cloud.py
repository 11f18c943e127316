"""Deduplicated, partitioned points for model fitting. One pass over the data evaluates any number of models."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placewise.functions.vectors import (
    point_fingerprint,
    deterministic_uniform,
    z_order_index,
)
from placewise.operators.clustering.kd_leaves import compute_kd_order
from placewise.plans.arrays import from_matrix, find_nearest_rows, to_matrix
from placewise.plans.checkpoints import checkpoint
from placewise.plans.ordering import add_row_number
from placewise.plans.parallel import once, task_count

COHORTS_AT_ONCE = 100
MAX_PARTIALS_COLLECTED = 10_000
ANCHORS = 512
ANCHOR_ROUNDS = 4

# A pass is far more expensive than its input size suggests, so partitions are sized by site count.
FEWEST_SITES_PER_TASK = 4_000
MAX_SITES_PER_TASK = 500_000

Kernel = Callable[[Any, np.ndarray, np.ndarray], np.ndarray]
Preparation = Callable[[np.ndarray, np.ndarray], Callable[[Any], np.ndarray]]


@dataclass(frozen=True)
class Cloud:
    """Checkpointed sites (`cohort`, `vector`, `weight`, `identity`), and the number of points in each cohort.

    Nearby sites are co-located. A large cohort is spread across all partitions, so a pass over a subset of the cohorts
    still keeps all tasks busy.
    """

    sites: DataFrame
    dimensions: int
    partitions: int
    cohorts: Mapping[int, int]

    @classmethod
    def of(
        cls, points: DataFrame, dimensions: int, cohort: Column | int = 0
    ) -> "Cloud":
        """Build a cloud from `points`, optionally split into cohorts by an integer column such as the day."""
        grouped = points.groupBy(F.lit(cohort).alias("cohort"), "vector")
        weight = F.count("*").cast("double").alias("weight")
        identity = F.min(point_fingerprint(points)).alias("identity")
        sites = _checkpoint_in_kd_order(
            grouped.agg(weight, identity).sortWithinPartitions("cohort")
        )
        sizes = (
            sites.groupBy("cohort")
            .agg(F.count("*").alias("sites"), F.sum("weight").alias("points"))
            .collect()
        )
        n_sites = sum(row.sites for row in sizes)
        n_partitions = min(
            task_count(points.sparkSession, n_sites, MAX_SITES_PER_TASK),
            n_sites // FEWEST_SITES_PER_TASK,
        )
        if n_partitions > 1:
            chunk_size = max(
                math.ceil(max(row.sites for row in sizes) / n_partitions),
                FEWEST_SITES_PER_TASK,
            )
            sites = _checkpoint_in_kd_order(
                _partition_by_z_order(sites, dimensions, n_partitions, chunk_size)
            )
        return cls(
            sites,
            dimensions,
            sites.rdd.getNumPartitions(),
            {row[0]: int(row.points) for row in sorted(sizes)},
        )

    @once
    def batches(self) -> list["Cloud"]:
        """Split the cloud into batches of cohorts whose initial centres, anchors and samples fit in memory together."""
        ids = sorted(self.cohorts)
        return [
            self.only(ids[start:][:COHORTS_AT_ONCE])
            for start in range(0, len(ids), COHORTS_AT_ONCE)
        ]

    def only(self, cohorts: Iterable[int]) -> "Cloud":
        """Return the cloud filtered to the given cohorts."""
        sizes = {cohort: self.cohorts[cohort] for cohort in cohorts}
        if len(sizes) == len(self.cohorts):
            return self
        return replace(
            self,
            sites=self.sites.filter(F.col("cohort").isin(list(sizes))),
            cohorts=sizes,
        )

    def total(
        self, kernel: Kernel, models: Mapping[tuple, Any]
    ) -> dict[tuple, np.ndarray]:
        """For each model, sum `kernel(model, vectors, weights)` over all sites in its cohort.

        The first element of each model's key is its cohort. The kernel must return a flat, fixed-length array.
        """
        return self.total_prepared(
            lambda vectors, weights: lambda model: kernel(model, vectors, weights),
            models,
        )

    def total_prepared(
        self, prepare: Preparation, models: Mapping[tuple, Any]
    ) -> dict[tuple, np.ndarray]:
        """Like `total`, but `prepare(vectors, weights)` does the work shared by all models and returns the kernel."""
        keys = list(models)
        map_fn = partial(
            _compute_partial_totals,
            prepare=prepare,
            models=[(key[0], models[key]) for key in keys],
        )
        partials_df = self.sites.mapInArrow(map_fn, "model int, totals array<double>")
        if self.partitions * len(keys) > MAX_PARTIALS_COLLECTED:
            partials_df = sum_arrays(partials_df, "totals")
        totals: dict[tuple, np.ndarray] = {}
        for model_idx, partial_sums in partials_df.collect():
            totals[keys[model_idx]] = totals.get(keys[model_idx], 0) + np.array(
                partial_sums
            )
        return totals

    def sample(
        self, size: int, seed: int = 0
    ) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Sample about `size` sites per cohort as (vectors, weights). Cohorts of up to `size` points are kept whole."""
        point_counts = F.create_map(
            *(F.lit(n).cast("bigint") for entry in self.cohorts.items() for n in entry)
        )
        is_sampled = (
            deterministic_uniform(F.col("identity"), F.lit(seed))
            < F.col("weight") * size / point_counts[F.col("cohort")]
        )
        sampled = (
            self.sites.filter(is_sampled)
            .toArrow()
            .sort_by([("cohort", "ascending"), ("identity", "ascending")])
        )
        cohort_batches = split_batches_by_cohort(sampled.combine_chunks().to_batches())
        return {
            cohort: (to_matrix(sites["vector"]), sites["weight"].to_numpy())
            for cohort, sites in cohort_batches
        }

    @once
    def anchors(self, count: int, seed: int) -> dict[int, np.ndarray]:
        """Select up to `count` anchor sites per cohort, so that every point in the cohort is near an anchor.

        Each round samples sites in proportion to their squared distance from the existing anchors, so that both
        isolated outliers and dense regions are covered (Bahmani et al., "Scalable k-means++", 2012).
        """
        anchors = {}
        n_per_round = -(-count // ANCHOR_ROUNDS)
        for round_idx in range(ANCHOR_ROUNDS):
            sites = self.sites.withColumn(
                "draw",
                deterministic_uniform(F.col("identity"), F.lit(round_idx), F.lit(seed)),
            )
            map_fn = partial(
                _sample_weighted_candidates, anchors=dict(anchors), count=n_per_round
            )
            candidates_df = sites.mapInArrow(
                map_fn, "cohort int, wait double, vector array<double>"
            )
            if (
                self.partitions * len(self.cohorts) * n_per_round
                > MAX_PARTIALS_COLLECTED
            ):
                rank = F.row_number().over(Window.partitionBy("cohort").orderBy("wait"))
                candidates_df = (
                    candidates_df.withColumn("turn", rank)
                    .filter(F.col("turn") <= n_per_round)
                    .drop("turn")
                )
            candidates_by_cohort = defaultdict(list)
            for cohort, _, vector in sorted(candidates_df.collect()):
                candidates_by_cohort[cohort].append(vector)
            for cohort, vectors in candidates_by_cohort.items():
                anchors[cohort] = np.array(
                    [*anchors.get(cohort, []), *vectors[:n_per_round]]
                )
        return anchors


def split_batches_by_cohort(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split record batches wherever the cohort changes, yielding (cohort, slice) pairs."""
    for batch in filter(len, batches):
        cohorts = batch["cohort"].to_numpy()
        starts = [0, *(np.flatnonzero(cohorts[1:] != cohorts[:-1]) + 1).tolist()]
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield int(cohorts[start]), batch[start:end]


def sum_arrays(frame: DataFrame, name: str) -> DataFrame:
    """Sum the array column `name` element-wise, grouping by all other columns."""
    keys = frame.drop(name).columns
    sums_df = (
        frame.select(*keys, F.posexplode(name))
        .groupBy(*keys, "pos")
        .agg(F.sum("col").alias("total"))
    )
    return sums_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias(name)
    )


def _partition_by_z_order(
    sites: DataFrame, dimensions: int, n_partitions: int, run: int
) -> DataFrame:
    """Sort sites by cohort and Z-order cell, then assign them to partitions round-robin in chunks of `run` rows.

    The arctangent transform produces small cells for z-scores near zero and large cells for outliers.
    """
    cell_exprs = [
        f"floor((atan(vector[{axis}]) / pi() + 0.5) * 63.99)"
        for axis in range(min(dimensions, 10))
    ]
    indexed_df, _ = add_row_number(
        sites.withColumn("cell", z_order_index(cell_exprs, 6)),
        "position",
        ["cohort", "cell", "vector"],
    )
    partitioned_df = indexed_df.repartitionById(
        n_partitions, F.expr(f"int(position DIV {run} % {n_partitions})")
    )
    return partitioned_df.sortWithinPartitions("position").select(*sites.columns)


def _checkpoint_in_kd_order(sites: DataFrame) -> DataFrame:
    def reorder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, batch in split_batches_by_cohort(batches):
            yield batch.take(compute_kd_order(to_matrix(batch["vector"])))

    return checkpoint(sites.mapInArrow(reorder, sites.schema))


def _compute_partial_totals(
    batches: Iterator[pa.RecordBatch],
    prepare: Preparation,
    models: list[tuple[int, Any]],
) -> Iterator[pa.RecordBatch]:
    models_by_cohort, totals = defaultdict(list), {}
    for index, (cohort, model) in enumerate(models):
        models_by_cohort[cohort].append((index, model))
    for cohort, sites in split_batches_by_cohort(batches):
        if cohort not in models_by_cohort:
            continue
        kernel = prepare(
            np.asfortranarray(to_matrix(sites["vector"])), sites["weight"].to_numpy()
        )
        for index, model in models_by_cohort[cohort]:
            totals[index] = totals.get(index, 0) + kernel(model)
    if totals:
        yield pa.record_batch(
            {
                "model": pa.array(totals.keys(), pa.int32()),
                "totals": list(totals.values()),
            }
        )


def _sample_weighted_candidates(
    batches: Iterator[pa.RecordBatch], anchors: Mapping[int, np.ndarray], count: int
) -> Iterator[pa.RecordBatch]:
    """Select `count` sites per cohort by weighted reservoir sampling, keeping the smallest exponential `wait` keys."""
    reservoirs: dict[int, pa.RecordBatch] = {}
    for cohort, sites in split_batches_by_cohort(batches):
        vectors = to_matrix(sites["vector"])
        sampling_weights = sites["weight"].to_numpy()
        if cohort in anchors:
            sampling_weights = (
                sampling_weights * find_nearest_rows(vectors, anchors[cohort])[1]
            )
        rows = np.flatnonzero(sampling_weights > 0)
        sampling_keys = (
            -np.log1p(-sites["draw"].to_numpy()[rows]) / sampling_weights[rows]
        )
        columns = {
            "cohort": sites["cohort"].take(rows),
            "wait": sampling_keys,
            "vector": from_matrix(vectors[rows]),
        }
        candidates = pa.record_batch(columns)
        reservoirs[cohort] = pa.concat_batches(
            [candidates, reservoirs.get(cohort, candidates[:0])]
        ).sort_by("wait")[:count]
    yield from reservoirs.values()
