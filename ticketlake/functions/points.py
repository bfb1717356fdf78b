"""Parsing and validation of well-known text (WKT) points."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, struct, when

from ticketlake.functions.cells import DECIMAL_PATTERN

_POINT_PATTERN = rf"^ *(?i:POINT) *\( *({DECIMAL_PATTERN}) +({DECIMAL_PATTERN}) *\) *\z"


def parse_wkt_point(wkt: Column) -> Column:
    """Parse `POINT (lon lat)` into a struct. Both fields are null for any other text or geometry type."""
    return struct(
        regexp_extract(wkt, _POINT_PATTERN, 1).try_cast("double").alias("lon"),
        regexp_extract(wkt, _POINT_PATTERN, 2).try_cast("double").alias("lat"),
    )


def valid_point_or_null(point: Column) -> Column:
    """Return the point if its longitude is finite and its latitude is in [-90, 90], otherwise null."""
    return when(
        (F.abs(point["lon"]) < float("inf")) & point["lat"].between(-90, 90), point
    )
