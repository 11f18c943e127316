"""Aggregates with fixed-size state, which Spark can partially aggregate before the shuffle for any group size."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NULL_DATE_SORT_KEY = 2**31 - 1


def date_sort_key() -> Column:
    """Return an integer sort key for `date`, with nulls last."""
    return F.coalesce(F.unix_date("date"), F.lit(_NULL_DATE_SORT_KEY))


def last_non_null(name: str, order_col: str) -> Column:
    """Return the last non-null value of column `name`, ordered by `order_col`. Ties resolve to the greatest value."""
    return F.expr(
        f"max(IF(`{name}` IS NULL, NULL, struct(`{order_col}`, `{name}` AS value))).value"
    )


def fixed_width_sort_key(name: str, order_col: str) -> Column:
    """Encode integer column `order_col` and double column `name` as one decimal that sorts like the pair.

    The key is null if either input is null. Spark can update a fixed-width value in place, so aggregating by this key
    uses hash aggregation, whereas a struct key forces a sort of all rows. The double is split losslessly into a signed
    exponent and a mantissa.
    """
    exponent = f"least(floor(log2(abs(`{name}`))), 1023)"
    prefix = f"`{order_col}` * 8192L + bigint(signum(`{name}`)) * ({exponent} + 1100)"
    # The clamp only affects infinity and NaN: a finite magnitude never exceeds 2 * 2^exponent.
    mantissa = f"bigint(greatest(least(`{name}` / pow(2, greatest({exponent}, -1074)), 4), -4) * {2**53}D)"
    return F.expr(f"CAST({prefix} AS decimal(15)) * {10**17}BD + {mantissa}")


def value_at_extreme_key(agg_name: str, name: str, sort_key: Column) -> Column:
    """Return the value of column `name` from the row with the `min` or `max` of `sort_key`, a `fixed_width_sort_key`.

    Computing each key inside the aggregate gives it its own codegen method. If the keys were projected as columns,
    they would all share one method that is too large for the JVM to compile.
    """
    agg_fn = {"min": F.min_by, "max": F.max_by}[agg_name]
    return agg_fn(F.col(f"`{name}`"), sort_key).alias(name)


def pair_count(x: Column, y: Column) -> Column:
    """Count the rows where both values are non-null."""
    return F.count_if(x.isNotNull() & y.isNotNull())


def pearson(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over rows where both values are non-null, or null if either side is constant.

    On a constant column, the built-in `corr` raises an error, or returns floating-point noise once partial
    aggregates have been merged. Constant columns are therefore detected by comparing min and max.
    """
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(both_vary, F.nanvl(r, F.lit(None)))


def spread(name: str) -> Column:
    """Compute the population standard deviation: exactly 0 for a constant column, null if it has no values."""
    return F.expr(f"IF(min(`{name}`) = max(`{name}`), 0D, stddev_pop(`{name}`))")
