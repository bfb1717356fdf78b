"""Validate downloaded CSV files and convert them to typed Parquet."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count_if,
    lit,
    size,
    sort_array,
    when,
    zeroifnull,
)

from ticketlake.functions.text import count_cells
from ticketlake.plans.landing import RowCountMismatch, type_rows
from ticketlake.schema import TICKET_COLUMNS
from ticketlake.sources.csv_files import CsvFiles
from ticketlake.sources.tables import Table

log = logging.getLogger(__name__)


def validate_files(lines: DataFrame) -> DataFrame:
    """Report each file's truncation status, actual record count, ragged records, and missing or unknown columns."""
    files = CsvFiles(lines)
    ragged_counts = (
        files.records(width=size("header"))
        .groupBy("file_name")
        .agg(count_if(count_cells(col("record")) != col("width")).alias("ragged"))
    )
    expected_columns = lit(list(TICKET_COLUMNS))
    return files.summary.join(ragged_counts, "file_name", "left").select(
        "file_name",
        "line_count",
        "cut_off",
        "record_count",
        when(~col("cut_off"), zeroifnull("ragged")).alias("ragged_records"),
        sort_array(array_except(expected_columns, "header")).alias("missing_columns"),
        sort_array(array_except("header", expected_columns)).alias("unknown_columns"),
    )


def convert_files(lines: DataFrame, target: Table, rejects: Table) -> DataFrame:
    """Publish typed records from all complete files with a common schema, and list truncated files in `rejects`."""
    files = CsvFiles(lines)
    draft = target.write(
        type_rows(files.select(TICKET_COLUMNS)).select(
            "file_name", "record_no", *TICKET_COLUMNS
        )
    )
    written_df = target.read_draft(draft)

    file_counts = files.summary.join(
        written_df.groupBy("file_name").count(), "file_name", "left"
    )
    is_mismatch = zeroifnull("record_count") != zeroifnull("count")
    truncated_count, mismatch_count, example_file = file_counts.agg(
        count_if("cut_off"),
        count_if(is_mismatch),
        F.min(when(is_mismatch, col("file_name"))),
    ).first()
    if mismatch_count:
        raise RowCountMismatch(
            f"{mismatch_count} file(s) have other counts once written, among them {example_file}"
        )

    rejects.replace(
        files.summary.filter("cut_off").select(
            "file_name", "line_count", lit("cut_off").alias("reason")
        )
    )
    if truncated_count:
        log.warning(
            "refused %d cut-off file(s); they are named in %s",
            truncated_count,
            rejects.path,
        )
    target.publish(draft)
    return written_df
