"""Ticket history (SCD Type 2): validity periods that track each ticket's status and responsible agency."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from ticketlake.operators.running import max_before, min_after, sum_before, with_running

_TICKET_KEY = ["ticket_id"]
_VERSION_ORDER = ["pulled_at", "update_id"]


def build_status_history(updates: DataFrame) -> DataFrame:
    """Build contiguous validity periods per ticket from versions that use the warehouse column names.

    A period starts at the first version and whenever status or agency changes. `next_status` and `next_agency` hold
    the state that takes effect at `valid_to`. A ticket with very many versions is split across tasks like any other
    skewed group.
    """
    state = struct("status", "agency").alias("state")
    versions = (
        updates.dropna(subset=_TICKET_KEY)
        .select(*_TICKET_KEY, *_VERSION_ORDER, "status", "agency")
        .distinct()
    )
    numbered_versions = with_running(
        versions,
        _TICKET_KEY,
        _VERSION_ORDER,
        position=sum_before(lit(1)),
        previous=max_before(struct(*_VERSION_ORDER, state)),
        next_pull=min_after(col("pulled_at")),
    )

    # Keep only the versions that start a period, plus the last version, which bounds the final period.
    boundaries = numbered_versions.select(
        *_TICKET_KEY,
        "position",
        "pulled_at",
        "status",
        "agency",
        (~col("previous.state").eqNullSafe(state)).alias("starts"),
    ).filter(col("starts") | col("next_pull").isNull())
    boundaries_with_next = with_running(
        boundaries,
        _TICKET_KEY,
        ["position"],
        earlier_periods=sum_before(lit(1)),
        next=min_after(struct("position", "starts", "pulled_at", "status", "agency")),
    )

    is_superseded = col("next.starts").eqNullSafe(True)
    end_position = when(is_superseded, col("next.position")).otherwise(
        coalesce("next.position", "position") + 1
    )
    return boundaries_with_next.filter("starts").select(
        *_TICKET_KEY,
        (col("earlier_periods") + 1).alias("period_no"),
        "status",
        "agency",
        col("pulled_at").alias("valid_from"),
        when(is_superseded, col("next.pulled_at")).alias("valid_to"),
        (~is_superseded).alias("is_current"),
        (end_position - col("position")).alias("version_count"),
        when(is_superseded, col("next.status")).alias("next_status"),
        when(is_superseded, col("next.agency")).alias("next_agency"),
    )
