"""Data quality checks on the raw string panel, for errors that lenient casting and aggregation would hide."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewise.columns import NUMERIC_COLUMNS
from placewise.functions.parsing import parse_date, parse_number
from placewise.plans.joins import lookup


def invalid_cells(
    raw: DataFrame, numeric_columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Return `iso_code`, `date_text`, `column_name` and `cell_text` for every non-null cell that fails to parse."""
    cells = raw.withColumn("date_text", F.col("date")).unpivot(
        ["iso_code", "date_text"],
        ["date", *numeric_columns],
        "column_name",
        "cell_text",
    )
    is_date = F.col("column_name") == "date"
    parses_to_null = F.when(is_date, parse_date("cell_text").isNull()).otherwise(
        parse_number("cell_text").isNull()
    )
    return cells.filter(F.col("cell_text").isNotNull() & parses_to_null)


def build_cell_report(
    raw: DataFrame,
    invalid_cells: DataFrame,
    numeric_columns: Sequence[str] = NUMERIC_COLUMNS,
) -> DataFrame:
    """Count the null, valid and invalid cells per typed column, given the output of `invalid_cells`."""
    count_exprs = (
        f"struct('{name}' AS column_name, count(`{name}`) AS n_filled)"
        for name in ("date", *numeric_columns)
    )
    totals = raw.selectExpr(
        "count(*) AS n_rows", f"array({', '.join(count_exprs)}) AS columns"
    )
    non_null_counts = totals.select("n_rows", F.inline("columns"))
    invalid_counts = invalid_cells.groupBy("column_name").agg(
        F.count("*").alias("n_invalid"), F.min("cell_text").alias("first_invalid")
    )
    return (
        non_null_counts.join(invalid_counts, "column_name", "left")
        .fillna({"n_invalid": 0})
        .selectExpr(
            "column_name",
            "n_rows - n_filled AS n_null",
            "n_filled - n_invalid AS n_valid",
            "n_invalid",
            "first_invalid",
            "n_invalid = 0 AS passes",
        )
    )


def find_duplicate_keys(raw: DataFrame) -> DataFrame:
    """Find (`iso_code`, `date`) keys with multiple rows. `n_versions` is 1 for exact duplicates and higher for conflicts.

    Duplicates are first detected on the two key columns alone, so only their rows are shuffled in full.
    """
    keys = ["iso_code", "day"]
    keyed = raw.withColumn("day", parse_date("date"))
    duplicate_keys = keyed.groupBy(*keys).count().filter("count > 1").select(*keys)
    versions = (
        lookup(keyed, duplicate_keys, keys, "left_semi").groupBy(*keyed.columns).count()
    )
    return (
        versions.withColumn("cases", parse_number("total_cases"))
        .groupBy("iso_code", F.col("day").alias("date"))
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.min("cases").alias("min_total_cases"),
            F.max("cases").alias("max_total_cases"),
        )
    )
