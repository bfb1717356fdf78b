"""CSV downloads: archiving raw rows by month and reassembling records from physical lines.

Spark reads a CSV file with quoted newlines in a single task and applies one header to all files. `CsvFiles` works on
a table of lines instead, so a large download is parsed in parallel and each file can have its own columns. A line
continues a quoted field exactly when the number of preceding quotes is odd, and that count can be summed block by
block.
"""

import posixpath
from collections.abc import Sequence
from functools import cached_property
from urllib.parse import urlparse

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    floor,
    greatest,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    struct,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from ticketlake.functions.text import (
    CSV_QUOTING,
    count_character,
    parse_first_cells,
    split_cells,
)
from ticketlake.operators.joins import join_summary
from ticketlake.schema import LAKE_SCHEMA, RAW_SCHEMA
from ticketlake.settings import rows_per_group
from ticketlake.sources.scratch import materialize
from ticketlake.sources.tables import MonthlyTable

# Standard CSV that round-trips every character: quotes are escaped by doubling and whitespace is not trimmed.
_CSV_OPTIONS = {
    **CSV_QUOTING,
    "header": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class RawArchive(MonthlyTable):
    """Unmodified source rows, partitioned by month and stored as CSV with a header and all ticket columns."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            "file_month",
            StructType([*RAW_SCHEMA, LAKE_SCHEMA["file_month"]]),
        )

    def _save(self, writer: DataFrameWriter, directory: str) -> None:
        writer.options(**_CSV_OPTIONS, quoteAll=True).csv(directory)

    def _load(self, reader: DataFrameReader, directories: list[str]) -> DataFrame:
        # The read fails if a header does not match the ticket columns.
        return reader.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False).csv(
            directories
        )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as rows of (`file_name`, `line_no`, `line`, `line_end`).

    `file_name` is relative to the files' common parent directory, so identical names in different directories do not
    collide. Lines end with LF or CRLF; any other carriage return is treated as data. Line numbers increase within a
    file but are not contiguous across its splits.
    """
    text = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    common_dir = posixpath.commonpath(
        [posixpath.dirname(urlparse(file).path) for file in text.inputFiles()] or ["/"]
    )
    prefix_pattern = (
        rf"^[^/]*(//[^/]*)?+(/[^/]+){{{common_dir.rstrip('/').count('/')}}}/"
    )
    relative_path = regexp_replace("_metadata.file_path", prefix_pattern, "")
    ends_with_cr = col("value").endswith("\r")
    lines = text.select(
        url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("position"),
        when(ends_with_cr, left("value", length("value") - 1))
        .otherwise(col("value"))
        .alias("line"),
        when(ends_with_cr, "\r\n").otherwise("\n").alias("line_end"),
    )
    split_line_no = row_number().over(
        Window.partitionBy("file_name", "split_start").orderBy("position")
    )
    # At most n + 1 lines start in a split of n bytes, so these numbers cannot overlap with those of the next split.
    return lines.select(
        "file_name",
        (2 * col("split_start") + split_line_no).alias("line_no"),
        "line",
        "line_end",
    )


class CsvFiles:
    """Parser for CSV files with headers, given as one row per physical line (`file_name`, `line_no`, `line`).

    Lines within a quoted field are joined with their `line_end` if that column exists, and with a line feed otherwise.
    """

    def __init__(self, lines: DataFrame):
        self._lines = lines.withColumns(
            {
                "block": floor(col("line_no") / rows_per_group(lines.sparkSession)),
                "quotes": count_character(col("line"), '"'),
                "filled": col("line") != "",
                "line_end": (
                    col("line_end") if "line_end" in lines.columns else lit("\n")
                ),
            }
        )

    @cached_property
    def summary(self) -> DataFrame:
        """Per-file `line_count` and truncation flag (`cut_off`), plus `record_count` and `header` unless truncated."""
        header = split_cells(col("record"), ",").alias("header")
        # A block can only contain part of the header if no record has ended before it.
        leading_records = self._records(
            col("starts_before") <= col("quotes_before") % 2
        )
        headers = leading_records.filter(col("record_no") == 0).select(
            "file_name", header
        )
        totals = self._blocks.groupBy("file_name", "cut_off").agg(
            F.sum("lines").alias("line_count"), F.sum("starts").alias("starts")
        )
        is_complete = ~col("cut_off")
        return materialize(
            totals.join(headers, "file_name", "left").select(
                "file_name",
                "line_count",
                "cut_off",
                when(is_complete, greatest(col("starts") - 1, lit(0))).alias(
                    "record_count"
                ),
                when(is_complete, coalesce("header", array())).alias("header"),
            )
        )

    def records(self, **file_columns: Column) -> DataFrame:
        """Return the data records (`record_no`, `record`) of complete files, plus columns computed from `summary`."""
        file_metadata = self.summary.select(
            "file_name", *(column.alias(name) for name, column in file_columns.items())
        )
        return join_summary(
            self._records(lit(True)).filter(col("record_no") > 0),
            file_metadata,
            ["file_name"],
        )

    def select(self, columns: Sequence[str]) -> DataFrame:
        """Return the data records with `columns` as strings, resolved by each file's header and null if missing."""
        positions = transform(
            lit(list(columns)), lambda name: array_position("header", name).cast("int")
        )
        max_position = self.summary.agg(F.max(array_max(positions))).first()[0] or 1
        records = self.records(places=positions).withColumn(
            "cells", parse_first_cells(col("record"), max_position)
        )
        select_exprs = (
            f"GET(cells, places[{index}] - 1) AS `{name}`"
            for index, name in enumerate(columns)
        )
        return records.selectExpr("file_name", "record_no", *select_exprs)

    @staticmethod
    def _sum_in_block(value: Column) -> Column:
        block_window = Window.partitionBy("file_name", "block").orderBy("line_no")
        return F.sum(value).over(block_window.rowsBetween(Window.unboundedPreceding, 0))

    @cached_property
    def _blocks(self) -> DataFrame:
        """Per-block counts of preceding quotes and record starts, and whether the block's file is truncated."""
        # Whether a block begins inside a quoted field is not known yet, so count record starts for both cases.
        quotes_balanced = (self._sum_in_block(col("quotes")) - col("quotes")) % 2 == 0
        blocks = (
            self._lines.withColumn("balanced", quotes_balanced)
            .groupBy("file_name", "block")
            .agg(
                count("*").alias("lines"),
                F.sum("quotes").alias("block_quotes"),
                count_if(col("filled") & col("balanced")).alias("starts_if_outside"),
                count_if(col("filled") & ~col("balanced")).alias("starts_if_inside"),
            )
        )
        file_window = Window.partitionBy("file_name")

        def sum_preceding_blocks(count_col: str) -> Column:
            return F.sum(count_col).over(file_window.orderBy("block")) - col(count_col)

        is_unquoted = col("quotes_before") % 2 == 0
        return materialize(
            blocks.withColumn(
                "cut_off", F.sum("block_quotes").over(file_window) % 2 == 1
            )
            .withColumn("quotes_before", sum_preceding_blocks("block_quotes"))
            .withColumn(
                "starts",
                when(is_unquoted, col("starts_if_outside")).otherwise(
                    col("starts_if_inside")
                ),
            )
            .withColumn("starts_before", sum_preceding_blocks("starts"))
        )

    def _records(self, block_filter: Column) -> DataFrame:
        """Assemble `record` strings from the matching blocks of complete files. The header has `record_no` 0."""
        blocks = self._blocks.filter(~col("cut_off") & block_filter)
        block_offsets = blocks.select(
            "file_name", "block", "quotes_before", "starts_before"
        )
        lines = self._lines.join(block_offsets, ["file_name", "block"])
        lines = lines.withColumn(
            "quotes_so_far", col("quotes_before") + self._sum_in_block(col("quotes"))
        )
        is_continuation = (col("quotes_so_far") - col("quotes")) % 2 == 1
        start_flag = (col("filled") & ~is_continuation).cast("int")
        numbered_lines = lines.withColumn(
            "record_no", col("starts_before") + self._sum_in_block(start_flag) - 1
        )
        fragments = numbered_lines.filter(col("filled") | is_continuation)

        # Most records are single-line and skip the second shuffle. For the rest, each group holds one record's lines.
        is_single_line = ~is_continuation & (col("quotes") % 2 == 0)
        single_line_df = fragments.filter(is_single_line).select(
            "file_name", "record_no", col("line").alias("record")
        )
        fragment = when(
            col("quotes_so_far") % 2 == 1, concat("line", "line_end")
        ).otherwise(col("line"))
        sorted_fragments = sort_array(
            collect_list(struct("line_no", fragment.alias("piece")))
        )
        record = array_join(sorted_fragments["piece"], "").alias("record")
        return single_line_df.union(
            fragments.filter(~is_single_line)
            .groupBy("file_name", "record_no")
            .agg(record)
        )
