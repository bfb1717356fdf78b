"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    A named column does not guarantee this: the optimiser inlines its expression into filters and array lambdas, where
    it would be re-evaluated for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` as a column, replacing any column of that name."""
    name = unique_column_name(df, "result")
    temp_df = df.withColumn(name, struct_col)
    return temp_df.withColumns(
        {field: col(name)[field] for field in temp_df.schema[name].dataType.names}
    ).drop(name)


def join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join `lookup_df` on its `key` column, adding the match as the struct `output_col` (null if unmatched).

    The join is null-safe. This also prevents it from reusing an existing partitioning, so Spark can split a skewed key
    whenever `lookup_df` is too large to broadcast.
    """
    key_col = unique_column_name(df, f"{output_col}_key")
    entries_df = lookup_df.select(
        col("key").alias(key_col),
        struct(*lookup_df.drop("key").columns).alias(output_col),
    )
    return df.join(entries_df, join_key.eqNullSafe(col(key_col)), "left").drop(key_col)


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample about `size` rows, capped at twice that number. Return all rows if there are at most `size`.

    Rows are sampled independently, so a large group of duplicates is represented proportionally instead of being
    included or excluded as a whole.
    """
    return df.sample(fraction=size / max(df.count(), size, 1), seed=0).limit(2 * size)
