import pytest
from pyspark.sql.functions import col, when

from ticketlake.llm.columns import bounded_sample


def test_sample_preserves_duplicate_fraction(spark):
    df = spark.range(30_000).select(
        when(col("id") % 3 > 0, col("id")).otherwise(-1).alias("value")
    )
    values = [row.value for row in bounded_sample(df, 1500).collect()]
    assert len(values) == pytest.approx(1500, rel=0.15)
    assert values.count(-1) / len(values) == pytest.approx(1 / 3, abs=0.06)


@pytest.mark.parametrize("count", [0, 7, 10])
def test_sample_returns_all_rows_of_small_table(spark, count):
    assert bounded_sample(spark.range(count), 10).count() == count
