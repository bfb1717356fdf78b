"""Tests that jobs leave only their results in the shared scratch directory."""

from pathlib import Path
from urllib.parse import urlparse

from ticketlake.sources.scratch import materialize, releases_steps, temporary_scratch


def test_intermediate_data_is_deleted_after_result_is_materialized(spark):
    @releases_steps
    def filter_odd_ids(df):
        return materialize(materialize(df).filter("id % 2 = 1"))

    with temporary_scratch(spark) as scratch_dir:
        result_df = filter_odd_ids(spark.range(6))
        assert [
            path.name.partition("-")[0]
            for path in Path(urlparse(scratch_dir).path).iterdir()
        ] == ["result"]
        assert sorted(row.id for row in result_df.collect()) == [1, 3, 5]
