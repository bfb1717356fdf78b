"""Feature hashing for arrays of tokens or categories, so that no term is dropped as out of vocabulary."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, explode

# Enough buckets per distinct term to keep hash collisions rare.
_BUCKETS_PER_TERM = 16

# Models store one coefficient per bucket, so the count is capped. Beyond the cap, terms are kept but collide more.
_MAX_BUCKETS = 2**20


def build_feature_hasher(df: DataFrame, input_col: str, output_col: str) -> HashingTF:
    """Build a `HashingTF` sized for the approximate number of distinct terms in the array column `input_col`."""
    num_terms = (
        df.select(explode(input_col).alias("term"))
        .agg(approx_count_distinct("term"))
        .first()[0]
    )
    num_buckets = 2 ** (_BUCKETS_PER_TERM * max(num_terms, 64)).bit_length()
    return HashingTF(
        numFeatures=min(num_buckets, _MAX_BUCKETS),
        inputCol=input_col,
        outputCol=output_col,
    )
