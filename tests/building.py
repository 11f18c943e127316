"""Builders for small test datasets. All places, codes and figures are synthetic."""

import datetime
import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from placewise.columns import (
    FEATURE_COLUMNS,
    MEASURE_COLUMNS,
    NUMERIC_COLUMNS,
    PANEL_COLUMNS,
)
from placewise.operators.features import FeatureTable, standardize
from placewise.plans.arrays import create_small_dataframe
from placewise.sources.panel import cast_panel_types

_TEXT_FIELDS = [(name, pa.string()) for name in PANEL_COLUMNS]
SCHEMAS = {
    "panel": pa.schema(_TEXT_FIELDS),
    "panel_files": pa.schema({"file_name": pa.string(), "csv_text": pa.string()}),
    "panel_revisions": pa.schema(
        [
            ("revision_id", pa.int64()),
            ("received_at", pa.timestamp("us")),
            *_TEXT_FIELDS,
        ]
    ),
    "place_groups": pa.schema(
        {"entry_id": pa.int64(), "location": pa.string(), "group_no": pa.int32()}
    ),
    "view_requests": pa.schema(
        {
            "request_id": pa.int64(),
            "requested_at": pa.timestamp("us"),
            "view_name": pa.string(),
            "iso_code": pa.string(),
            "measure_name": pa.string(),
            "anchor_date": pa.date32(),
            "per_million": pa.bool_(),
            "week_step": pa.int32(),
            "quantile_level": pa.float64(),
        }
    ),
    "study_dates": pa.schema({"study_date": pa.date32()}),
    "lineitem": pa.schema(
        {
            "l_suppkey": pa.int64(),
            "l_shipdate": pa.timestamp("us"),
            "l_returnflag": pa.string(),
        }
        | dict.fromkeys(["l_quantity", "l_extendedprice", "l_discount"], pa.float64())
    ),
    "events": pa.schema(
        {
            "user_id": pa.int64(),
            "ts": pa.timestamp("us"),
            "event_type": pa.string(),
            "value": pa.float64(),
        }
    ),
}

day = datetime.date.fromisoformat
parse_timestamp = datetime.datetime.fromisoformat


def make_report(code: str | None, date: str | None, **cells) -> dict:
    """Build a string-typed panel row for a country named after its code. `cells` override the defaults."""
    row = {
        "iso_code": code,
        "continent": "North",
        "location": code,
        "date": date,
    } | cells
    return {name: None if value is None else str(value) for name, value in row.items()}


def make_revision(
    number: int, received: str, code: str | None, date: str | None, **cells
) -> dict:
    return {
        "revision_id": number,
        "received_at": parse_timestamp(received),
    } | make_report(code, date, **cells)


def make_request(number: int, view: str, **parameters) -> dict:
    return {
        "request_id": number,
        "requested_at": parse_timestamp("2024-08-01"),
        "view_name": view,
    } | parameters


def table(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    df = spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[table_name]))
    return df.withColumns(
        {
            c: df[c].cast("timestamp_ntz")
            for c, dtype in df.dtypes
            if dtype == "timestamp"
        }
    )


def make_panel(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return cast_panel_types(table(spark, "panel", rows))


def append_parquet_file(
    data_dir: Path, table_name: str, rows: Iterable[Mapping]
) -> None:
    """Append `rows` to a table in `data_dir` as a new Parquet part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[table_name]), part_file)


def create_data_folder(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Create a data directory with the given rows, writing all other tables as empty."""
    for table_name in SCHEMAS:
        append_parquet_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def place_name(number: int) -> str:
    return f"place {number:05}"


def make_points_df(
    spark: SparkSession, vectors: Sequence, clusters: Sequence[int] | None = None
) -> DataFrame:
    """Build a multi-partition DataFrame of points, with locations numbered in input order."""
    vectors = np.array(vectors, dtype=float).reshape(len(vectors), -1).tolist()
    rows = zip(
        map(place_name, range(len(vectors))),
        vectors,
        [0] * len(vectors) if clusters is None else clusters,
    )
    points = create_small_dataframe(
        spark, rows, "location string, vector array<double>, cluster int"
    ).repartition(3, "location")
    return points.drop("cluster") if clusters is None else points


def make_feature_table(
    spark: SparkSession, vectors: Sequence, clusters: Sequence[int] | None = None
) -> FeatureTable:
    """Build a feature table with `vectors` as the raw values of the first default features, one per dimension."""
    columns = FEATURE_COLUMNS[: np.size(vectors[0])]
    points = make_points_df(spark, vectors, clusters).selectExpr(
        "*", *(f"vector[{i}] AS {c}" for i, c in enumerate(columns))
    )
    return standardize(points.drop("vector"), columns)


def make_blobs(
    sizes: Sequence[int], dimensions: int = 6, spread: float = 1.0, seed: int = 0
):
    """Generate well-separated clusters and return the shuffled vectors with their ground-truth labels."""
    rng = np.random.default_rng(seed)
    centroids = 10 + 20 * np.eye(max(dimensions, len(sizes)))[: len(sizes), :dimensions]
    true_labels = rng.permutation(np.repeat(np.arange(len(sizes)), sizes))
    return (
        centroids[true_labels]
        + spread * rng.normal(size=(len(true_labels), dimensions)),
        true_labels,
    )


def make_feature_reports(vectors: np.ndarray, date: str = "2021-03-07") -> list[dict]:
    return [
        make_report(place_name(i), date, **dict(zip(FEATURE_COLUMNS, row)))
        for i, row in enumerate(vectors.tolist())
    ]


def create_dirty_data_folder(data_dir: Path, seed: int = 1) -> str:
    """Create a data directory with malformed values, ties, duplicates, confusable names and a skewed location key."""
    rng = random.Random(seed)
    locations = [
        "Åland",
        "A\N{COMBINING RING ABOVE}land",
        "åland",
        " Åland",
        'Say "no", please',
        "",
        "\U0001f30d",
        "Ａ",
    ]
    locations += map(place_name, range(30))
    dates = [
        "2021-02-21",
        "2021-02-28",
        "2021-03-07",
        " 2021-03-07 ",
        "2021-03-14",
        "2021-03-21",
        "2024-06-02",
    ] * 3
    dates += [
        "2021-02-30",
        "2021-03",
        "0000-01-01",
        "0001-01-01",
        "9999-12-31",
        "2021-03-07\n",
        "",
        None,
    ]
    dirty_values = [
        "0",
        "-0.0",
        "-1.0",
        "-999",
        " 7 ",
        "1.5E+1",
        ".5",
        "5.",
        "1,204",
        "14d",
        "inf",
        "NaN",
        "1e999",
        "",
        "\t3",
    ]

    def make_numeric_value(column: str, location_index: int) -> str | None:
        if (sample := rng.random()) < 0.12:
            return (
                rng.choice(dirty_values)
                if sample < 0.06 and column not in FEATURE_COLUMNS
                else None
            )
        if column == "human_development_index":
            return f"{0.5 + 0.005 * (location_index % 13) + 0.2 * (location_index % 3):.3f}"
        if column in FEATURE_COLUMNS:
            return f"{100 * (1 + location_index % 3) + rng.uniform(0, 45):.3f}"
        return str(rng.choice([1, 2, 2, 3, 50, rng.randrange(10**6)]))

    def make_panel_row() -> dict:
        location_index = 0 if rng.random() < 1 / 3 else rng.randrange(len(locations))
        cells = {
            column: make_numeric_value(column, location_index)
            for column in NUMERIC_COLUMNS
            if (location_index, column) != (5, "aged_65_older")
        }
        continent = "North" if location_index % 9 != 8 else None
        identifiers = {
            "iso_code": f"C{location_index % 31}",
            "location": locations[location_index],
            "continent": continent,
        }
        identifiers = {
            name: value for name, value in identifiers.items() if rng.random() > 0.05
        }
        return identifiers | {"date": rng.choice(dates)} | cells

    def make_csv_export() -> str:
        header = rng.sample(PANEL_COLUMNS, 27) + ["remarks", "date"]
        records = [
            header,
            *(
                [record.get(name) for name in header]
                for record in (make_panel_row() for _ in range(12))
            ),
            header,
        ]
        lines = [
            ",".join(
                "NA" if c is None else '"' + c.strip().replace('"', '""') + '"'
                for c in r
            )
            for r in records
        ]
        lines += ["", lines[1] + ",surplus", lines[2] + ',"cut off', "C1,,"]
        return rng.choice(["", "\N{BYTE ORDER MARK}"]) + rng.choice(
            ["\n", "\r\n"]
        ).join(lines)

    def make_random_request(number: int) -> dict:
        return make_request(
            number,
            rng.choice(["series", "distribution", "box", "bands", "Box"]),
            iso_code=rng.choice(["C0", "C0", "C7", "c7", "", None]),
            measure_name=rng.choice(
                [*MEASURE_COLUMNS[:5], "Total_Cases", "population", None]
            ),
            anchor_date=rng.choice(
                [day("2021-03-07")] * 3 + [day("0001-01-08"), day("9999-12-31"), None]
            ),
            per_million=rng.choice([True, False, None]),
            week_step=rng.choice([1, 2, 0, -1, None, 2**31 - 1]),
            quantile_level=rng.choice(
                [0.0, 0.37, 0.9, 1.0, 1.5, -0.1, float("nan"), None]
            ),
        )

    def make_fact_rows(table_name: str) -> list[dict]:
        amounts = [
            1.0,
            2.5,
            2.5,
            40.0,
            7.0,
            0.0,
            -3.0,
            None,
            float("nan"),
            float("inf"),
        ]
        choices = [
            [1, 1, 2, 3, None],
            [*map(parse_timestamp, timestamps), None],
            ["A", "", None],
            *[amounts] * 3,
        ]
        return [
            dict(zip(SCHEMAS[table_name].names, map(rng.choice, choices)))
            for _ in range(120)
        ]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rows[::7]

    group_locations = [*locations, None, "unknown"]
    timestamps = ["2023-12-31T23:59", "2024-01-01T00:00", "2022-05-05T12:00"]
    csv_texts = [
        None,
        "",
        "\r\n\n",
        "iso_code,date",
        *(make_csv_export() for _ in range(6)),
    ]
    return create_data_folder(
        data_dir,
        panel=add_duplicates([make_panel_row() for _ in range(600)]),
        panel_files=[
            {"file_name": f"export {i}.csv", "csv_text": text}
            for i, text in enumerate(csv_texts)
        ],
        panel_revisions=add_duplicates(
            [
                {
                    "revision_id": i,
                    "received_at": parse_timestamp(rng.choice(timestamps)),
                }
                | make_panel_row()
                for i in range(50)
            ]
        ),
        place_groups=[
            {
                "entry_id": 99 - i,
                "location": rng.choice(group_locations),
                "group_no": i % 4 - 1 if i else 10,
            }
            for i in range(60)
        ],
        view_requests=add_duplicates([make_random_request(i) for i in range(150)]),
        study_dates=[
            {"study_date": day(text)}
            for text in ("2021-03-07", "2021-03-14", "2022-01-02", "2024-06-02")
        ],
        lineitem=make_fact_rows("lineitem"),
        events=make_fact_rows("events"),
    )
