"""Euclidean geometry on `array<double>` columns.

Sums are unrolled per coordinate because Spark generates code for plain arithmetic but interprets higher-order array
functions. The expressions are long, so they are built as SQL strings and take SQL operands, usually column names.
"""

import json
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert nested lists and dicts to a single literal of the given type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def vectors_to_sql(vectors: list[list[float]]) -> str:
    """Format a list of vectors as a SQL literal."""
    return f"from_json('{json.dumps(vectors)}', 'array<array<double>>')"


def squared_distance(a: str, b: str, dimensions: int) -> Column:
    """Compute the squared Euclidean distance between two vectors."""
    return F.expr(_squared_distance_sql(a, b, dimensions))


def bounding_box(vector: str, dimensions: int) -> list[Column]:
    """Return the aggregates `low` and `high`, the opposite corners of the bounding box of a group's vectors."""
    return [
        F.expr(
            f"array({', '.join(f'{agg_name}({vector}[{i}])' for i in range(dimensions))}) AS {corner}"
        )
        for agg_name, corner in (("min", "low"), ("max", "high"))
    ]


def squared_distance_to_box(vector: str, dimensions: int) -> Column:
    """Compute a lower bound on the squared distance from `vector` to any point in the box from `low` to `high`."""
    axis_distances = (
        f"greatest(low[{i}] - {vector}[{i}], {vector}[{i}] - high[{i}], 0D)"
        for i in range(dimensions)
    )
    return F.expr(_sum_of_squares_sql(axis_distances))


def nearest_centre(vector: str, centres: str, dimensions: int) -> Column:
    """Return `struct<squared_distance, index>` for the nearest of `centres`. Ties resolve to the lowest index."""
    distance_struct = f"struct({_squared_distance_sql(vector, 'centre', dimensions)} AS squared_distance, index)"
    return F.expr(
        f"array_min(transform({centres}, (centre, index) -> {distance_struct}))"
    )


def z_order_index(cell_coords: Sequence[str], bits: int) -> Column:
    """Compute a Z-order index of at most 63 bits by interleaving the low `bits` of each integer cell coordinate."""
    spread_bits = [
        sum((n >> bit & 1) << (bit * len(cell_coords)) for bit in range(bits))
        for n in range(2**bits)
    ]
    lookup_sql = f"from_json('{spread_bits}', 'array<bigint>')"
    return F.expr(
        " + ".join(
            f"shiftleft({lookup_sql}[{coord} & {2**bits - 1}], {axis})"
            for axis, coord in enumerate(cell_coords)
        )
    )


def point_fingerprint(points_df: DataFrame) -> Column:
    """Hash a point's `location` and raw features, which unlike z-scores have no floating-point noise between runs."""
    raw_feature_cols = [
        name for name in points_df.columns if f"z_{name}" in points_df.columns
    ]
    return F.xxhash64("location", *(raw_feature_cols or ["vector"]))


def deterministic_uniform(*keys: Column) -> Column:
    """Hash the keys to a pseudo-random number in [0, 1), so that sampling is reproducible across retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(2**52)) / float(2**52)


def _squared_distance_sql(a: str, b: str, dimensions: int) -> str:
    return _sum_of_squares_sql(f"{a}[{i}] - {b}[{i}]" for i in range(dimensions))


def _sum_of_squares_sql(terms: Iterable[str]) -> str:
    return " + ".join(f"pow({term}, 2)" for term in terms)
