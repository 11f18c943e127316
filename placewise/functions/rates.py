"""Normalization helpers that make places of different sizes comparable."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLION = 1e6


def per_million(value: Column) -> Column:
    """Return `value` per million of the row's `population`, or null if the population is null or zero."""
    return F.try_divide(value, F.col("population")) * MILLION


def per_million_with_fallback(value: Column) -> Column:
    """Like `per_million`, but treat a null or zero population as 1 so that charts do not lose data points."""
    population = F.col("population")
    return value / F.when(population != 0, population).otherwise(1.0) * MILLION


def null_to_zero(name: str) -> Column:
    """Return column `name` with nulls replaced by 0."""
    return F.coalesce(F.col(name), F.lit(0.0))


def log_scale(value: Column) -> Column:
    """Compute `ln(1 + value)`, treating null as 0. Returns null for values of -1 or less."""
    return F.log1p(F.coalesce(value, F.lit(0.0)))
