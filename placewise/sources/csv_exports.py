"""Read CSV exports whose headers differ from file to file.

Spark's CSV source applies one schema to every file by position. This module reads each file as lines and
maps cells to columns by name, using that file's own header. Files are comma-separated with double-quote
quoting and hold one record per line; for cells with line breaks, see `csv_records`.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placewise.columns import PANEL_COLUMNS
from placewise.functions.vectors import typed_literal
from placewise.plans.arrays import create_small_dataframe
from placewise.plans.checkpoints import checkpoint, measure
from placewise.plans.joins import lookup
from placewise.plans.parallel import repartition_small_scan

# Strings that spreadsheet and dataframe tools write for a missing value.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

UNCLOSED_QUOTE = "unclosed quote"
SURPLUS_CELLS = "surplus cells"

LARGE_TEXT_BYTES = 2**20

_FILE_LAYOUT_COLUMNS = ("file_name", "width", "positions")
FILE_NAME_SQL = "url_decode(replace(substring_index(file_path, '/', -1), '+', '%2B'))"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_CELL_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


@dataclass(frozen=True)
class Exports:
    """A set of CSV files, split into headers and data lines.

    `headers` has one row per file: `file_name` and `header`, its column names. `records` has one row per
    non-empty data line: `file_name`, `line`, the header's `width`, and the `positions` of `columns` in it.
    Empty files in a directory appear in neither DataFrame, but `list_files` includes them.
    """

    headers: DataFrame
    records: DataFrame
    columns: Sequence[str]
    list_files: Callable[[], list[str]] = list

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, columns: Sequence[str] = PANEL_COLUMNS
    ) -> "Exports":
        """Read CSV files from a directory, or from a `.parquet` archive with the schema `from_texts` expects."""
        if is_archive(path):
            return cls.from_texts(
                repartition_small_scan(spark.read.parquet(path)), columns
            )
        text_df = spark.read.text(path, lineSep="\n")
        return replace(
            cls.from_lines(with_source_metadata(text_df), columns),
            list_files=text_df.inputFiles,
        )

    @classmethod
    def from_texts(
        cls, files_df: DataFrame, columns: Sequence[str] = PANEL_COLUMNS
    ) -> "Exports":
        """Build from a DataFrame with one row per file: `file_name` and its full contents in `csv_text`.

        Most files are parsed by the task that reads them. Only the lines of large files are repartitioned.
        """
        text = F.coalesce("csv_text", F.lit(""))
        text = F.when(
            text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
        ).otherwise(text)
        lines = F.array_remove(
            F.transform(F.split(text, "\n"), _strip_carriage_return), ""
        )
        split_df = files_df.withColumn("lines", lines).withColumn(
            "header", F.coalesce(_parse_cells(F.get("lines", 0)), F.array())
        )

        def explode_records(condition: Column) -> DataFrame:
            data_lines = F.posexplode(F.slice("lines", 2, F.array_size("lines"))).alias(
                "number", "line"
            )
            layout_df = split_df.filter(condition).select(
                "file_name", "lines", *header_layout(columns)
            )
            return layout_df.select(*_FILE_LAYOUT_COLUMNS, data_lines)

        is_large = F.octet_length("csv_text") > LARGE_TEXT_BYTES
        repartitioned_df = explode_records(is_large).repartition(
            "file_name", F.expr("number DIV 256")
        )
        return cls(
            split_df.select("file_name", "header"),
            explode_records(~is_large).union(repartitioned_df).drop("number"),
            columns,
        )

    @classmethod
    def from_lines(
        cls, lines_df: DataFrame, columns: Sequence[str] = PANEL_COLUMNS
    ) -> "Exports":
        """Build from lines read by Spark's text source and passed through `with_source_metadata`.

        A large file is split across tasks. Its header is the first line of its first block.
        """
        line = F.col("line")
        header_line = F.col("header_line")
        lines_df = lines_df.withColumn("line", _strip_carriage_return(line)).filter(
            line != ""
        )
        first_line = F.min(F.struct("block_start", "number", line))["line"].alias(
            "header_line"
        )
        headers = measure(
            lines_df.withColumn("number", F.monotonically_increasing_id())
            .groupBy("file_path")
            .agg(first_line)
            .withColumns(
                {
                    "file_name": F.expr(FILE_NAME_SQL),
                    "header": _parse_cells(header_line),
                }
            )
            .select("*", *header_layout(columns))
        )
        # Line numbers are not stable across scans, because Spark may split the files differently. Instead,
        # filter out all lines that equal the header, count them, and add back all but one per file.
        lines_df = lookup(lines_df, headers, ["file_path"])
        is_first_block = (
            F.row_number().over(Window.partitionBy("file_path").orderBy("block_start"))
            == 1
        )
        repeated_headers_df = checkpoint(
            lines_df.filter(line == header_line)
            .groupBy("file_path", "block_start", *_FILE_LAYOUT_COLUMNS, line)
            .count()
            .withColumn(
                "repeats", (F.col("count") - is_first_block.cast("int")).cast("int")
            )
            .select(*_FILE_LAYOUT_COLUMNS, F.explode(F.array_repeat(line, "repeats")))
        )
        records_df = (
            lines_df.filter(line != header_line)
            .select(*_FILE_LAYOUT_COLUMNS, line)
            .union(repeated_headers_df)
        )
        return cls(headers.frame.select("file_name", "header"), records_df, columns)

    def accepted(self) -> DataFrame:
        """Return the well-formed records, mapped to named columns by `map_cells_to_columns`."""
        return map_cells_to_columns(
            self._checked().filter(F.col("reason").isNull()), self.columns
        )

    def rejected(self) -> DataFrame:
        """Return `file_name`, `reason` and `line` for every record that cannot be matched to its header."""
        return (
            self._checked()
            .filter(F.col("reason").isNotNull())
            .select("file_name", "reason", "line")
        )

    def audit(self) -> DataFrame:
        """Report each file's total and malformed record counts, and its missing and unexpected columns."""
        reason = F.col("reason")
        count_exprs = {
            "n_records": F.count("*"),
            "n_broken": F.count_if(reason == UNCLOSED_QUOTE),
            "n_overlong": F.count_if(reason == SURPLUS_CELLS),
            "n_short": F.count_if(
                reason.isNull() & (F.array_size("cells") < F.col("width"))
            ),
        }
        counts_df = (
            self._checked()
            .groupBy("file_name")
            .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        )
        expected_columns = typed_literal(list(self.columns), "array<string>")
        paths_df = create_small_dataframe(
            self.headers.sparkSession, zip(self.list_files()), "file_path string"
        )
        empty_headers_df = paths_df.selectExpr(
            f"{FILE_NAME_SQL} AS file_name", "array() AS header"
        )
        files_df = self.headers.union(
            empty_headers_df.join(self.headers, "file_name", "left_anti")
        )
        return files_df.join(counts_df, "file_name", "left").select(
            "file_name",
            *(F.coalesce(name, F.lit(0)).alias(name) for name in count_exprs),
            F.sort_array(F.array_except(expected_columns, "header")).alias(
                "absent_columns"
            ),
            F.sort_array(F.array_except("header", expected_columns)).alias(
                "unknown_columns"
            ),
        )

    def _checked(self) -> DataFrame:
        line = F.col("line")
        quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
        reason = F.when(quote_count % 2 == 1, UNCLOSED_QUOTE).when(
            F.array_size("cells") > F.col("width"), SURPLUS_CELLS
        )
        return self.records.withColumn("cells", _parse_cells(line)).withColumn(
            "reason", reason
        )


def is_archive(path: str) -> bool:
    """Return whether `path` is a Parquet archive of exports rather than a directory of CSV files."""
    return path.rstrip("/").endswith(".parquet")


def with_source_metadata(text_df: DataFrame) -> DataFrame:
    """Add the file path and block offset to each line from a batch or streaming text source."""
    return text_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS block_start",
        "value AS line",
    )


def header_layout(columns: Sequence[str]) -> list[Column]:
    """Return the header's width and the zero-based index of each column's first occurrence (-1 if missing)."""
    names = typed_literal(list(columns), "array<string>")
    positions = F.transform(
        names, lambda name: (F.array_position("header", name) - 1).cast("int")
    )
    return [F.array_size("header").alias("width"), positions.alias("positions")]


def map_cells_to_columns(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `file_name` and one string column per name in `columns`, from records with `cells` and `positions`.

    Missing columns, the missing cells of short records, and `MISSING_TOKENS` become null.
    """

    def get_cell(position: Column) -> Column:
        text = F.get("cells", position)
        return F.when(~text.isin(*MISSING_TOKENS), text)

    rows_df = records_df.select(
        "file_name", F.transform("positions", get_cell).alias("row")
    )
    return rows_df.selectExpr(
        "file_name", *(f"row[{i}] AS `{name}`" for i, name in enumerate(columns))
    )


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _parse_cells(line: Column) -> Column:
    """Parse a line into unquoted cells. Most lines contain no quotes and use a plain split as a fast path."""

    def unquote(cell: Column) -> Column:
        unescaped = F.replace(
            F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(cell.startswith('"') & cell.endswith('"'), unescaped).otherwise(
            cell
        )

    raw_cells = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CELL_PATTERN))
    return F.when(line.contains('"'), F.transform(raw_cells, unquote)).otherwise(
        F.split(line, ",")
    )
