"""Request density on a square grid. Tickets are aggregated per cell, then neighbours are matched by cell index."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    concat_ws,
    count,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from ticketlake.functions.measures import weighted_mode
from ticketlake.operators.components import connected_components, with_component
from ticketlake.schema import X, Y
from ticketlake.sources.scratch import materialize

_CELL_KEY = ["cell_x", "cell_y"]
_NEIGHBOURHOOD_OFFSETS = list(product((-1, 0, 1), repeat=2))


def get_located_tickets(tickets: DataFrame) -> DataFrame:
    """Return tickets with valid coordinates, adding `x` and `y` in whole feet. The source uses 0 for "unknown"."""
    located = tickets.filter((col(X) > 0) & (col(Y) > 0))
    return located.withColumns({"x": col(X).cast("long"), "y": col(Y).cast("long")})


def cell_index(column: str, cell_feet: int) -> Column:
    """Return the index of the cell that contains a positive coordinate."""
    return call_function("div", col(column), lit(cell_feet))


def with_cells(df: DataFrame, cell_feet: int) -> DataFrame:
    """Add `cell_x` and `cell_y` to rows with `x` and `y`."""
    return df.withColumns(
        {"cell_x": cell_index("x", cell_feet), "cell_y": cell_index("y", cell_feet)}
    )


def _shift_cells(cells: DataFrame, offsets: list[tuple[int, int]]) -> DataFrame:
    """Explode each cell into one row per offset, shifting its index by that offset. `is_own` flags offset (0, 0)."""
    offset_array = array(
        *(struct(lit(dx).alias("dx"), lit(dy).alias("dy")) for dx, dy in offsets)
    )
    dx, dy = col("dx"), col("dy")
    return cells.select("*", inline(offset_array)).withColumns(
        {
            "cell_x": col("cell_x") + dx,
            "cell_y": col("cell_y") + dy,
            "is_own": (dx == 0) & (dy == 0),
        }
    )


def compute_density(tickets: DataFrame, cell_feet: int = 1000) -> DataFrame:
    """Compute each cell's request count, top problem, 3x3 neighbourhood total and whether it is a strict local peak."""
    cells = (
        with_cells(get_located_tickets(tickets), cell_feet)
        .groupBy(*_CELL_KEY, "problem")
        .count()
        .groupBy(*_CELL_KEY)
        .agg(
            F.sum("count").alias("rows"), weighted_mode("problem", "count").alias("top")
        )
    )
    is_own = col("is_own")
    request_count = F.max(when(is_own, col("rows")))
    top_problem = F.max(when(is_own, col("top")))
    neighbourhoods = (
        _shift_cells(cells, _NEIGHBOURHOOD_OFFSETS)
        .groupBy(*_CELL_KEY)
        .agg(
            request_count.alias("request_count"),
            top_problem["value"].alias("top_problem"),
            zeroifnull(top_problem["rows"]).alias("top_problem_rows"),
            F.sum("rows").alias("area_requests"),
            (request_count > zeroifnull(F.max(when(~is_own, col("rows"))))).alias(
                "is_peak"
            ),
        )
    )
    return neighbourhoods.dropna(subset="request_count")


def find_hotspot_regions(tickets: DataFrame, cell_feet: int = 500) -> DataFrame:
    """Find regions of adjacent cells that each have at least the mean request count of non-empty cells."""
    cells = materialize(
        with_cells(get_located_tickets(tickets), cell_feet)
        .groupBy(*_CELL_KEY)
        .agg(
            count("*").alias("rows"), avg("x").alias("mean_x"), avg("y").alias("mean_y")
        )
    )
    total_requests, cell_count = cells.agg(F.sum("rows"), count("*")).first()
    min_requests = -(-total_requests // cell_count) if cell_count else 0

    cell_id = concat_ws(",", *_CELL_KEY)
    dense_cells = cells.filter(col("rows") >= min_requests).withColumn("name", cell_id)
    # Adjacency is symmetric, so checking half of the neighbours finds every edge.
    shifted = _shift_cells(
        dense_cells.select(*_CELL_KEY, col("name").alias("a")),
        [offset for offset in _NEIGHBOURHOOD_OFFSETS if offset > (0, 0)],
    )
    edges = shifted.join(
        dense_cells.select(*_CELL_KEY, col("name").alias("b")), _CELL_KEY
    )

    anchor = F.min(struct(*_CELL_KEY))
    request_count = col("rows")
    regions = (
        with_component(dense_cells, "name", connected_components(edges))
        .groupBy("component")
        .agg(
            anchor["cell_x"].alias("anchor_x"),
            anchor["cell_y"].alias("anchor_y"),
            count("*").alias("cell_count"),
            F.sum(request_count).alias("request_count"),
            F.max(request_count).alias("peak_requests"),
            (F.sum(request_count * col("mean_x")) / F.sum(request_count)).alias(
                "center_x"
            ),
            (F.sum(request_count * col("mean_y")) / F.sum(request_count)).alias(
                "center_y"
            ),
        )
    )
    return regions.drop("component")
