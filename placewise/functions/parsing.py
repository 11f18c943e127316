"""Parse string columns as numbers and dates. Surrounding spaces are ignored and malformed values become null.

Spark's casts are too lenient on their own: they accept `14d`, `0x1p3` and `inf` as numbers and `2021-03`
as a date. A panel needs dozens of these expressions in one plan, so they are written as SQL strings, which are
fast to build, and kept short, so that the method Spark generates for them stays small enough for the JVM to compile.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_number(name: str) -> Column:
    """Parse a string column as a finite decimal number with an optional sign and exponent."""
    # The regex rejects invalid characters and the cast validates the syntax. Taking the value modulo infinity
    # preserves finite numbers and turns an overflow such as 1e999 into NaN, so only one cast is needed.
    number_sql = f"nanvl(try_cast(`{name}` AS double) % double('inf'), NULL)"
    return F.expr(f"IF(`{name}` RLIKE '[^-+.0123456789eE ]', NULL, {number_sql})")


def parse_date(name: str) -> Column:
    """Parse a string column as a valid `yyyy-MM-dd` date in year 1 or later."""
    return F.expr(rf"""CASE WHEN `{name}` RLIKE r'^ *(?!0000)\d\d\d\d-\d\d-\d\d *\z'
            THEN try_cast(`{name}` AS date) END""")


def fail_on_parse_error(name: str, parsed: Column) -> Column:
    """Return `parsed`, failing the job if a non-null value in column `name` could not be parsed."""
    parse_error = F.raise_error(
        F.concat(F.lit(f"Invalid text in column {name}: "), F.col(name))
    )
    return F.when(F.col(name).isNotNull(), F.coalesce(parsed, parse_error))
