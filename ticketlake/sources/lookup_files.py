"""Reader for the two manually maintained lookup tables, delivered as pipe-delimited files with one record per line."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, min_by, nullif

from ticketlake.functions.text import split_cells

log = logging.getLogger(__name__)

AGENCY_FILE = "agency_details.csv"
HOUSING_FILE = "housing_details.csv"

# Maps file headers to output column names.
HEADERS = {
    "Agency": "agency",
    "Complaint Type": "problem",
    "Descriptor": "problem_detail",
    "Public View": "public_view",
    "Location_Type": "location_type",
    "BMP": "building_management_program",
}


def read_lookup_file(
    lines: DataFrame, file_name: str, headers: Mapping[str, str] = HEADERS
) -> DataFrame:
    """Parse one lookup file from a table of lines. Empty fields and missing columns become null."""
    file_lines = lines.filter(col("file_name") == file_name)
    header = split_cells(min_by("line", "line_no"), "|")
    header_line_no, header_names = file_lines.agg(F.min("line_no"), header).first()
    if header_names is None:
        log.warning("the lookup file %s is missing or empty", file_name)
    positions = {name: index for index, name in enumerate(header_names or [])}

    def get_field(name: str):
        if name not in positions:
            return lit(None).cast("string")
        return nullif(get("cells", positions[name]), lit(""))

    records = file_lines.filter(
        (col("line_no") > lit(header_line_no)) & (col("line") != "")
    )
    parsed = records.select(split_cells(col("line"), "|").alias("cells"))
    return parsed.select(
        *(get_field(name).alias(column) for name, column in headers.items())
    )
