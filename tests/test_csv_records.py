"""Test that multiline CSV parsing matches Python's `csv` module for any file split. All files are synthetic."""

import csv
import io
import random

import pytest

from placewise import cli
from placewise.queries import loading
from placewise.sources import csv_records
from placewise.sources.csv_records import Records
from placewise.sources.outputs import load
from tests.building import create_data_folder
from tests.comparing import assert_matches_sql, collect_sorted_rows

BOM = "\N{BYTE ORDER MARK}"
_draw = random.Random(5)
_SYMBOLS = ['"', '"', '""', ",", ",", "a", "é ", "\n", "\r\n", "\r"]
TEXTS = [
    "",
    "\r\n\n",
    '""',
    f'{BOM}a,b\n"cut\r\noff',
    f'{BOM}a,b\n"cut off\n',
    'a\n"cut off\r',
    'a,b\n5" disk,"x"y"z\n"one\n\n""two""\n",2\n',
    'a,b\n"' + "a cell that spans many splits\n" * 80 + '",1\nlast',
    "a,b\r" + '1,"x\ry"\r' * 9_000 + '2,"x\r\ny"\r\n\r\n3,4\n"open\r',
    *("".join(_draw.choices(_SYMBOLS, k=size)) for size in [1_500] * 4 + [12] * 40),
]
FILES = {f"export {index}.csv": text for index, text in enumerate(TEXTS)}


def parse_with_python_csv(file_name, text):
    def read_records(content):
        reader = csv.reader(io.StringIO(content.removeprefix(BOM), newline=""))
        first_line = 1
        for fields in reader:
            if fields:
                yield first_line, tuple(fields)
            first_line = reader.line_num + 1

    records = list(read_records(text))
    has_unclosed_quote = len(list(read_records(f"{text}\nmore"))) == len(records)
    for record in records:
        extra_fields = len(record[1]) - len(records[0][1])
        status = (
            "header"
            if record is records[0]
            else (
                "overlong"
                if extra_fields > 0
                else "short" if extra_fields < 0 else "ok"
            )
        )
        yield file_name, record[0], (
            "unclosed" if has_unclosed_quote and record is records[-1] else status
        ), record[1]


@pytest.fixture(scope="module")
def expected():
    return sorted(
        record
        for name, text in FILES.items()
        for record in parse_with_python_csv(name, text)
    )


def test_parses_files_across_many_splits(
    spark, tmp_path, settings, monkeypatch, expected
):
    settings("spark.sql.files.maxPartitionBytes", 700)
    settings("spark.sql.files.openCostInBytes", 0)
    monkeypatch.setattr(csv_records, "LARGE_FILE_BYTES", 2_000)
    for name, text in FILES.items():
        (tmp_path / name).write_bytes(text.encode())

    assert collect_sorted_rows(Records.open(spark, str(tmp_path)).table) == expected
    blocks = (
        csv_records._read_file_lines(spark, str(tmp_path))
        .filter("file_name = 'export 8.csv'")
        .select("block")
    )
    assert blocks.distinct().count() > 100


def test_parses_archived_texts_across_many_blocks(
    spark, tmp_path, monkeypatch, expected
):
    monkeypatch.setattr(csv_records, "LINES_PER_BLOCK", 3)
    archived_files = [
        {"file_name": name, "csv_text": text}
        for name, text in (FILES | {"null.csv": None}).items()
    ]
    folder = create_data_folder(tmp_path, panel_files=archived_files)
    records = loading.load_multiline_csv(spark, folder)
    assert collect_sorted_rows(records) == expected
    assert_matches_sql(records, "load_multiline_csv", folder)


def test_load_casts_valid_records_reports_malformed_ones_and_is_idempotent(
    spark, tmp_path, out
):
    text = 'total_cases,location,notes\n 7 ,"Two\r\nlines",x\n\nNA\n1,2,3,4\n"never\nclosed'
    folder = create_data_folder(
        tmp_path, panel_files=[{"file_name": "a.csv", "csv_text": text}]
    )
    loading.load_multiline_csv(spark, folder, out)
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/a.csv").write_bytes(text.encode())

    cli.main(
        ["startup", "--multiline", "--exports", str(tmp_path / "inbox"), "--out", out]
    )

    assert collect_sorted_rows(
        load(spark, out, "panel"), "location", "total_cases"
    ) == [(None, None), ("Two\r\nlines", 7)]
    rejected = collect_sorted_rows(
        load(spark, out, "rejected_records"), "file_name", "first_line", "reason"
    )
    assert rejected == [("a.csv", 6, "surplus cells"), ("a.csv", 7, "unclosed quote")]
