r"""Parallel reader for CSV exports whose quoted cells may contain line breaks.

Spark's `multiLine` option reads each file in a single task, because a task that starts mid-file cannot tell whether
it is inside a quoted cell. This module evaluates every block of lines for both initial quote states. A prefix scan
over a file's blocks, one row each, then resolves the actual state, and only multiline records are reassembled.

A quote opens a quoted cell only as the cell's first character. Inside, commas and line endings are literal, a doubled
quote is an escaped quote, and an unescaped quote closes the cell. Lines end in `\n`, `\r\n` or `\r`. These rules
match Python's `csv` module.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from placewise.columns import PANEL_COLUMNS
from placewise.plans.checkpoints import checkpoint
from placewise.plans.joins import lookup
from placewise.plans.parallel import repartition_small_scan
from placewise.sources.csv_exports import (
    FILE_NAME_SQL,
    SURPLUS_CELLS,
    UNCLOSED_QUOTE,
    header_layout,
    is_archive,
    map_cells_to_columns,
)
from placewise.sources.files import FileSystem

LINES_PER_BLOCK = 20_000
# Smaller files are safe to read unsplit, so line separator detection is skipped for them.
LARGE_FILE_BYTES = 16 * 2**20

_LINE_PATTERN = r"[^\r\n]*+(?:\r\n?|\n)|[^\r\n]++"
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT_PATTERN}\z'
)
_CELL_PATTERN = rf'(?:"({_QUOTED_TEXT_PATTERN})")?+([^,]*+),'


@dataclass(frozen=True)
class Records:
    """Parsed CSV records.

    `table` has one row per record: `file_name`, the one-based `first_line`, a `status` and the unquoted `cells`.
    The status is the first match among `unclosed` (the file ends inside quotes), `header` (the file's first
    record), `overlong` (more cells than the header), `short` (fewer) and `ok`. Empty lines are skipped.
    """

    table: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Records":
        """Read CSV files from a directory, or from a `.parquet` archive with `file_name` and `csv_text` columns."""
        lines_df = (
            _split_archive_lines(repartition_small_scan(spark.read.parquet(path)))
            if is_archive(path)
            else _read_file_lines(spark, path)
        )
        records_df = checkpoint(
            _assemble_records(lines_df).withColumn("cells", _parse_cells()).drop("text")
        )
        width = F.col("width")
        cell_count = F.size("cells")
        header_aggs = F.min("first_line").alias("header_line"), F.min_by(
            cell_count, "first_line"
        ).alias("width")
        status = (
            F.when(F.col("is_open"), "unclosed")
            .when(F.col("first_line") == F.col("header_line"), "header")
            .when(cell_count > width, "overlong")
            .when(cell_count < width, "short")
            .otherwise("ok")
        )
        joined_df = lookup(
            records_df, records_df.groupBy("file_name").agg(*header_aggs), ["file_name"]
        )
        return cls(
            joined_df.select("file_name", "first_line", status.alias("status"), "cells")
        )

    def accepted(self, columns: Sequence[str] = PANEL_COLUMNS) -> DataFrame:
        """Return `file_name` and one string column per name in `columns` for `ok` and `short` records."""
        headers_df = self.table.filter("status = 'header'").withColumnRenamed(
            "cells", "header"
        )
        valid_df = self.table.filter("status IN ('ok', 'short')")
        return map_cells_to_columns(
            lookup(
                valid_df,
                headers_df.select("file_name", *header_layout(columns)),
                ["file_name"],
            ),
            columns,
        )

    def rejected(self) -> DataFrame:
        """Return `file_name`, `first_line`, `reason` and `cells` for records that cannot be matched to their header."""
        reason = (
            F.when(F.col("status") == "unclosed", UNCLOSED_QUOTE)
            .otherwise(SURPLUS_CELLS)
            .alias("reason")
        )
        return self.table.filter("status IN ('unclosed', 'overlong')").select(
            "file_name", "first_line", reason, "cells"
        )


def _split_archive_lines(files_df: DataFrame) -> DataFrame:
    text = F.regexp_replace("csv_text", "\\A\N{BYTE ORDER MARK}", "")
    lines_df = files_df.select(
        "file_name",
        F.posexplode(F.regexp_extract_all(text, F.lit(_LINE_PATTERN), 0)).alias(
            "place", "line"
        ),
    )
    return lines_df.selectExpr(
        "*",
        f"place DIV {LINES_PER_BLOCK} AS block",
        "1 AS counts",
        "0 AS bytes",
        "0 AS file_size",
    )


def _read_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines with their endings. Large files with no LF in the first 64 KiB are split on CR instead."""
    listing_df = spark.read.format("binaryFile").load(folder)
    fs = FileSystem(spark, folder)
    large_files = (
        listing_df.filter(F.col("length") > LARGE_FILE_BYTES)
        .select("path", "_metadata.file_path")
        .collect()
    )
    cr_delimited_paths = [
        file.file_path for file in large_files if b"\n" not in fs.head(file.path, 2**16)
    ]
    return _read_with_separator(spark, folder, "\n", cr_delimited_paths).unionByName(
        _read_with_separator(spark, folder, "\r", cr_delimited_paths)
    )


def _read_with_separator(
    spark: SparkSession, folder: str, separator: str, unfed: list[str]
) -> DataFrame:
    """Read the lines of the files delimited by `separator`. `unfed` lists the paths of the CR-delimited files.

    The text source strips the separator and any byte-order mark, so a separator is appended to every chunk.
    Comparing the total `bytes` with `file_size` shows whether the file really had a trailing separator.
    The LF of a CRLF that was split across chunks has `counts` set to 0, so it is not counted as a line.
    """
    chunks_df = spark.read.text(folder, lineSep=separator)
    is_lf_separator = separator == "\n"
    chunks_df = chunks_df.filter(
        F.col("_metadata.file_path").isin(unfed) != is_lf_separator
    )
    chunks_df = chunks_df.select(
        "value", "_metadata.*", F.monotonically_increasing_id().alias("piece")
    )
    lines = F.regexp_extract_all(
        F.concat("value", F.lit(separator)), F.lit(_LINE_PATTERN), 0
    )
    chunks_df = chunks_df.withColumns(
        {"file_name": F.expr(FILE_NAME_SQL), "bytes": F.octet_length("value") + 1}
    )
    return chunks_df.select("*", F.posexplode(lines).alias("part", "line")).selectExpr(
        "file_name",
        "struct(piece, part) AS place",
        "line",
        "file_block_start AS block",
        rf"int(part > 0 OR line != '\n' OR {is_lf_separator}) AS counts",
        "IF(part = 0, bytes, 0) AS bytes",
        "file_size",
    )


def _propagate_quote_state(transitions_df: DataFrame, order: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions cumulatively over the `order` window.

    On input, `if_out` and `if_in` say whether a row ends inside quotes when it starts outside or inside them. On
    output, they cover all rows up to and including the current one, and `was_out` and `was_in` cover the preceding
    rows. A transition keeps, flips or sets the state, so the result is the last state set XOR the parity of later flips.
    """
    running_window = order.rowsBetween(Window.unboundedPreceding, 0)
    if_out = F.col("if_out")
    if_in = F.col("if_in")
    transitions_df = transitions_df.withColumn(
        "flipped", F.count_if(if_out & ~if_in).over(running_window) % 2 == 1
    )
    flipped = F.col("flipped")
    last_set_state = F.last(
        F.when(if_out == if_in, if_out != flipped), ignorenulls=True
    ).over(running_window)
    initial_states = {"out": False, "in": True}
    transitions_df = transitions_df.withColumns(
        {
            f"if_{name}": F.coalesce(last_set_state, F.lit(in_quotes)) != flipped
            for name, in_quotes in initial_states.items()
        }
    )
    return transitions_df.withColumns(
        {
            f"was_{name}": F.lag(f"if_{name}", 1, in_quotes).over(order)
            for name, in_quotes in initial_states.items()
        }
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Combine lines into records.

    Returns `file_name`, `first_line`, `text` without its final line ending, and `is_open` (a quote is unclosed at EOF).
    """
    line = F.col("line")
    block_keys = ["file_name", "block"]
    block_window = Window.partitionBy(*block_keys).orderBy("place")
    file_window = Window.partitionBy("file_name").orderBy("block")
    lines_df = lines_df.withColumns(
        {
            "if_out": line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN),
            "if_in": ~line.contains('"')
            | F.concat(F.lit('"'), line).rlike(_UNCLOSED_QUOTE_PATTERN),
            "number": F.sum("counts").over(block_window),
            "turn": F.row_number().over(block_window),
        }
    )
    record_starts = {
        f"start_{state}": F.max(F.when(~F.col(f"was_{state}"), F.col("number"))).over(
            block_window
        )
        for state in ("out", "in")
    }
    lines_df = checkpoint(
        _propagate_quote_state(lines_df, block_window)
        .withColumns(record_starts)
        .drop("place", "counts", "flipped")
    )

    block_end_aggs = (
        F.max_by(name, "turn").alias(name)
        for name in ("if_out", "if_in", "number", "file_size", *record_starts)
    )
    blocks_df = _propagate_quote_state(
        lines_df.groupBy(*block_keys).agg(
            *block_end_aggs, F.sum("bytes").alias("bytes")
        ),
        file_window,
    )
    blocks_df = blocks_df.withColumn(
        "lines_before", F.sum("number").over(file_window) - F.col("number")
    )
    last_record_start = F.max(F.expr("lines_before + IF(was_out, start_in, start_out)"))
    extra_bytes = F.sum("bytes").over(Window.partitionBy("file_name")) - F.col(
        "file_size"
    )
    blocks_df = blocks_df.select(
        *block_keys,
        "lines_before",
        F.col("was_out").alias("starts_in"),
        last_record_start.over(
            file_window.rowsBetween(Window.unboundedPreceding, -1)
        ).alias("open_since"),
        extra_bytes.isin(1, 1 - len("\N{BYTE ORDER MARK}".encode())).alias("is_padded"),
    )

    resolved_df = lookup(lines_df, blocks_df, block_keys).withColumns(
        {
            "first_line": F.expr(
                "coalesce(lines_before + IF(starts_in, start_in, start_out), open_since)"
            ),
            "is_open": F.expr("IF(starts_in, if_in, if_out)"),
            "is_part": F.expr("IF(starts_in, was_in OR if_in, was_out OR if_out)"),
        }
    )
    record_keys = ["file_name", "first_line", "is_padded"]
    concatenated_lines = F.array_join(
        F.sort_array(F.collect_list(F.struct("block", "turn", "line")))["line"], ""
    )
    multiline_df = (
        resolved_df.filter("is_part")
        .groupBy(*record_keys)
        .agg(concatenated_lines, F.bool_and("is_open"))
    )
    records_df = (
        resolved_df.filter("NOT is_part")
        .select(*record_keys, "line", "is_open")
        .union(multiline_df)
    )
    ending_length_sql = r"CASE WHEN is_open THEN int(is_padded IS TRUE) WHEN endswith(line, '\r\n') THEN 2"
    text = F.expr(
        rf"left(line, length(line) - {ending_length_sql} ELSE int(right(line, 1) IN ('\r', '\n')) END) AS text"
    )
    return records_df.select("file_name", "first_line", text, "is_open").filter(
        "text != ''"
    )


def _parse_cells() -> Column:
    """Parse `text` into unquoted cells. Most records contain no quotes and use a plain split as a fast path."""
    terminated_text = F.expr("""text || IF(is_open, '",', ',')""")
    quoted_parts, unquoted_parts = (
        F.regexp_extract_all(terminated_text, F.lit(_CELL_PATTERN), group)
        for group in (1, 2)
    )
    cells = F.zip_with(
        quoted_parts,
        unquoted_parts,
        lambda quoted, unquoted: F.concat(
            F.replace(quoted, F.lit('""'), F.lit('"')), unquoted
        ),
    )
    return F.when(F.col("text").contains('"'), cells).otherwise(F.split("text", ","))
