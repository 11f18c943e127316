"""Validate and cast the string columns of a raw panel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewise.columns import ID_COLUMNS, NUMERIC_COLUMNS
from placewise.functions.parsing import parse_date, parse_number, fail_on_parse_error


def require_columns(df: DataFrame, required_columns: Sequence[str]) -> None:
    """Raise a `ValueError` listing any `required_columns` that are missing from `df`."""
    existing_columns = set(df.columns)
    if missing_columns := [
        name for name in required_columns if name not in existing_columns
    ]:
        raise ValueError(
            f"The table lacks required columns: {', '.join(missing_columns)}"
        )


def cast_panel_types(
    raw_df: DataFrame, numbers: Sequence[str] = NUMERIC_COLUMNS, strict: bool = False
) -> DataFrame:
    """Parse `date` and any columns in `numbers` that exist. All other columns and all rows are preserved.

    Malformed strings become null, or fail the job if `strict`. Non-string columns are only cast, with
    NaN converted to null, so a typed panel can be passed wherever a raw one is expected.
    """
    require_columns(raw_df, (*ID_COLUMNS, "date"))
    cast_exprs = {}
    for name, dtype in raw_df.dtypes:
        if name != "date" and name not in numbers:
            continue
        if dtype == "string":
            parsed = parse_date(name) if name == "date" else parse_number(name)
            cast_exprs[name] = fail_on_parse_error(name, parsed) if strict else parsed
        elif name == "date":
            cast_exprs[name] = F.col(name).cast("date")
        else:
            cast_exprs[name] = F.expr(f"nanvl(double(`{name}`), NULL)")
    return raw_df.withColumns(cast_exprs)
