"""Panel lookups: the location directory, date summaries and the latest value of each column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewise.functions.aggregates import (
    date_sort_key,
    fixed_width_sort_key,
    last_non_null,
    value_at_extreme_key,
)
from placewise.plans.ordering import add_row_number

MAX_LEADING_CODES = 1_000


def sort_by_code_and_date(df: DataFrame, date_col: Column | str = "date") -> DataFrame:
    """Sort by ISO code, then date, nulls last.

    The input partition ID breaks ties, so that the rows of a skewed (code, date) key can be split across tasks.
    """
    sort_keys = F.asc_nulls_last("iso_code"), F.asc_nulls_last(date_col), "_source"
    return (
        df.withColumn("_source", F.spark_partition_id())
        .orderBy(*sort_keys)
        .drop("_source")
    )


def get_display_names(panel_df: DataFrame) -> DataFrame:
    """Return each code's latest location name as `display_name`. Ties take the greatest name; it may be null."""
    latest_row = F.max(F.struct(date_sort_key().alias("day"), "location"))
    with_code_df = panel_df.filter(F.col("iso_code").isNotNull())
    return with_code_df.groupBy("iso_code").agg(
        latest_row["location"].alias("display_name")
    )


def build_directory(panel_df: DataFrame) -> DataFrame:
    """Return each ISO code with its display name as `location` and its index in code order as `code_position`."""
    names_df = get_display_names(panel_df).withColumnRenamed("display_name", "location")
    directory_df, _ = add_row_number(names_df, "code_position", ["iso_code"])
    return directory_df


def get_codes_at_positions(
    panel_df: DataFrame, positions: Sequence[int]
) -> dict[int, str]:
    """Map a small set of directory positions to their ISO codes, omitting positions that are out of range."""
    if max(positions, default=0) >= MAX_LEADING_CODES:
        matched_df = build_directory(panel_df).filter(
            F.col("code_position").isin(list(positions))
        )
        return dict(matched_df.select("code_position", "iso_code").collect())
    codes_df = panel_df.select("iso_code").dropna().distinct().orderBy("iso_code")
    leading_rows = codes_df.take(max(positions, default=-1) + 1)
    return {
        position: row.iso_code
        for position, row in enumerate(leading_rows)
        if position in positions
    }


def summarize_dates(panel_df: DataFrame) -> DataFrame:
    """Count rows and sum new cases per date. `is_active` is true if that sum is non-null and non-zero."""
    new_cases_sum = F.sum("new_cases")
    return (
        panel_df.filter(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.count("*").alias("n_rows"),
            new_cases_sum.alias("new_cases_sum"),
            F.coalesce(new_cases_sum != 0, F.lit(False)).alias("is_active"),
        )
    )


def get_latest_values(
    panel_df: DataFrame, columns: Sequence[str], **first_cols: str
) -> DataFrame:
    """Return the latest non-null value of each column per location. Values in one row may come from different dates.

    Rows with a null date count as latest and ties take the greatest value, so the result is independent of row order.
    Each entry in `first_cols`, passed as `alias="column"`, adds the first value of that numeric column among the
    location's country rows, ordered by code and then date, with nulls last and ties taking the smallest value.

    The panel is never sorted: numeric values are selected by fixed-width sort keys. Text columns, which have low
    cardinality per location, act as extra grouping keys in a first aggregation. The panel may be a streaming
    DataFrame if only numeric columns and `date` are requested.
    """
    dtypes = dict(panel_df.dtypes)
    num_cols = [name for name in columns if dtypes[name] == "double"]
    text_cols = [
        name
        for name in dict.fromkeys([*columns, *["iso_code"] * len(first_cols)])
        if name not in (*num_cols, "date")
    ]
    valid_df = panel_df.filter(F.col("location").isNotNull()).withColumn(
        "_day", date_sort_key()
    )
    aggs = [F.max("date").alias("date")]
    aggs += [
        value_at_extreme_key("max", name, fixed_width_sort_key(name, "_day"))
        for name in num_cols
    ]
    if not text_cols:
        return valid_df.groupBy("location").agg(*aggs).select("location", *columns)

    day_cols = {name: f"_day_{position}" for position, name in enumerate(columns)}
    aggs += [
        F.expr(f"max(IF(`{name}` IS NULL, NULL, _day)) AS {day}")
        for name, day in day_cols.items()
    ]
    final_aggs = [
        last_non_null(name, day).alias(name) for name, day in day_cols.items()
    ]
    for alias, name in first_cols.items():
        valid_df = valid_df.withColumn(
            alias, F.when(F.col("continent").isNotNull(), F.col(name))
        )
        day = F.min(F.when(F.col(alias).isNotNull(), F.col("_day"))).alias(
            f"_day_{alias}"
        )
        aggs += [
            value_at_extreme_key("min", alias, fixed_width_sort_key(alias, "_day")),
            day,
        ]
        sort_key = F.struct(F.isnull("iso_code"), "iso_code", f"_day_{alias}", alias)
        final_aggs.append(
            F.min(F.when(F.col(alias).isNotNull(), sort_key))[alias].alias(alias)
        )
    return (
        valid_df.groupBy("location", *text_cols)
        .agg(*aggs)
        .groupBy("location")
        .agg(*final_aggs)
    )
