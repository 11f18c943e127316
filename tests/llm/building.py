"""Builders for small test corpora of randomly generated words."""

import random
import string

import pyarrow as pa

from placewise.plans.arrays import create_small_dataframe

# Names that operators use for temporary columns. Tests add them to the input to check for name collisions.
CONFLICTING_COLUMNS = (
    "row",
    "rank",
    "count",
    "key",
    "size",
    "start",
    "spans",
    "component",
    "_partition",
    "_salt",
    "a.b",
)


def words(count, seed, alphabet=string.ascii_lowercase):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def prose(count, seed, alphabet=string.ascii_lowercase):
    return " ".join(words(count, seed, alphabet))


def table(spark, rows, schema):
    """Create a DataFrame from `rows` with `CONFLICTING_COLUMNS` appended."""
    extra_fields = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    return create_small_dataframe(
        spark,
        [(*row, *CONFLICTING_COLUMNS) for row in rows],
        f"{schema}, {extra_fields}",
    )


def documents(spark, rows):
    return table(spark, rows, "doc_id bigint, text string")


def preserves_conflicting_columns(rows):
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def sorted_rows(result: pa.Table):
    return sorted(zip(*result.to_pydict().values()))
