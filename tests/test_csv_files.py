"""Check that records reassembled from lines match Python's CSV reader. All files are synthetic."""

import csv
import io
import random

import pytest

from tests.comparing import assert_same_rows
from tests.made_up import generate_csv_downloads, make_line_rows
from ticketlake.plans import conversion
from ticketlake.plans.conversion import convert_files, validate_files
from ticketlake.plans.landing import RowCountMismatch, type_rows
from ticketlake.settings import session_settings
from ticketlake.sources.csv_files import CsvFiles, read_lines
from ticketlake.sources.tables import Table

COLUMN_NAMES = ["unique_key", "status", "resolution_description", "location"]


def expected_records(files: dict[str, str]) -> list[tuple]:
    rows = []
    for name, text in files.items():
        if text.count('"') % 2 == 0:
            records = csv.DictReader(io.StringIO(text, newline=""))
            rows += [
                (name, record_no, *(record.get(c) or "" for c in COLUMN_NAMES))
                for record_no, record in enumerate(records, 1)
            ]
    return rows


def create_lines_df(inputs, files: dict[str, str]):
    rows = [line for name, text in files.items() for line in make_line_rows(name, text)]
    random.Random(0).shuffle(rows)
    return inputs(extract_lines=rows).read("extract_lines")


def test_parses_embedded_quotes_and_newlines_across_block_boundaries(
    inputs, as_if_huge
):
    rng = random.Random(0)
    fragments = [
        '"',
        '"',
        ",",
        "\n",
        "\n\n",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "\x00",
        "\ufeff",
        "\uffff",
        "a",
    ]
    files = {}
    for quoting in (csv.QUOTE_ALL, csv.QUOTE_MINIMAL):
        records = [
            [
                "".join(rng.choices(fragments, k=rng.randint(0, 4)))
                for _ in range(rng.randint(1, 6))
            ]
            for _ in range(3000)
        ]
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(
            [rng.sample(COLUMN_NAMES, 4), *records]
        )
        files[f"quoting_{quoting}.csv"] = buffer.getvalue()

    assert_same_rows(
        CsvFiles(create_lines_df(inputs, files))
        .select(COLUMN_NAMES)
        .fillna("")
        .collect(),
        expected_records(files),
    )


def test_reads_files_from_disk_across_many_splits(spark, tmp_path):
    files = generate_csv_downloads(seed=2)
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 5000}):
        records_df = CsvFiles(read_lines(spark, str(tmp_path))).select(COLUMN_NAMES)
    assert_same_rows(records_df.fillna("").collect(), expected_records(files))


def test_validation_reports_errors_per_file(inputs):
    files = {
        "ragged.csv": 'status,"x",x2\n"a,\n\nb",,\n\n1,2\n1,2,3,4',
        "cut.csv": 'status\n"Clo',
        "blank.csv": "\n",
    }
    reports = {
        row.file_name: row
        for row in validate_files(create_lines_df(inputs, files)).collect()
    }

    assert reports["ragged.csv"][1:5] == (7, False, 3, 2)
    assert (
        reports["ragged.csv"].unknown_columns == ["x", "x2"]
        and len(reports["ragged.csv"].missing_columns) == 43
    )
    assert reports["cut.csv"][1:] == (2, True, None, None, None, None)
    assert reports["blank.csv"][1:5] == (2, False, 0, 0)


def test_conversion_reports_rejected_files_and_validates_row_counts(
    spark, inputs, tmp_path, monkeypatch
):
    lines_df = create_lines_df(
        inputs, {"whole.csv": "status\nOpen\nClosed", "cut.csv": 'status\nOpen\n"Clo'}
    )
    converted_table, rejected_table = (
        Table(spark, str(tmp_path / name)) for name in ("converted", "refused")
    )
    assert convert_files(lines_df, converted_table, rejected_table).count() == 2
    assert [row.file_name for row in rejected_table.read().collect()] == ["cut.csv"]

    monkeypatch.setattr(
        conversion,
        "type_rows",
        lambda raw_df: type_rows(raw_df).filter("status = 'Open'"),
    )
    with pytest.raises(RowCountMismatch, match="whole.csv"):
        convert_files(lines_df, converted_table, rejected_table)
    assert converted_table.read().count() == 2


def test_preserves_quoted_carriage_returns_and_distinguishes_files_with_same_name(
    spark, tmp_path, as_if_huge
):
    files = {
        "a/x 1+1.csv": 'unique_key,status\r\n1,"p\r\nq\rr\n\r\n"\r\n\r\n2,Open\r\n',
        "b/x 1+1.csv": '"long' + "\n" * 20 + 'name",status,unique_key\n,Closed,3\n',
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes(text.encode())
    for path in (str(tmp_path), f"{tmp_path}/*/*.csv"):
        assert_same_rows(
            CsvFiles(read_lines(spark, path)).select(COLUMN_NAMES).fillna("").collect(),
            expected_records(files),
        )
