"""Text helpers for parsing delimited records and normalising case and whitespace."""

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_csv,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    transform,
    translate,
    trim,
    upper,
    when,
)

# Standard CSV quoting, where a quote is escaped by doubling. Without the second option the parser drops NUL characters.
CSV_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


def _unquote(cell: Column) -> Column:
    inner = substring(cell, 2, length(cell) - 2)
    return when(
        cell.startswith('"') & cell.endswith('"'), replace(inner, lit('""'), lit('"'))
    ).otherwise(cell)


def split_cells(record: Column, separator: str) -> Column:
    """Split a delimited record into cell values. Quoted cells may contain separators, newlines and doubled quotes."""
    escaped_separator = re.escape(separator)
    # Possessive quantifiers prevent regex backtracking and recursion, regardless of cell length.
    cell = rf'((?:"[^"]*+"|[^"{escaped_separator}]++|")*+){escaped_separator}'
    return transform(
        regexp_extract_all(concat(record, lit(separator)), lit(cell), 1), _unquote
    )


def parse_first_cells(record: Column, num_cells: int) -> Column:
    """Parse the leading cells of a CSV record. Empty and missing cells may be null or absent from the result.

    A known cell count allows using Spark's CSV parser, which is several times faster than `split_cells`. That parser
    treats U+FFFF as the end of the record and may treat a leading U+FEFF as a byte order mark, so those records fall
    back to `split_cells`.
    """
    names = [f"cell_{index}" for index in range(num_cells)]
    parsed = from_csv(
        record, ", ".join(f"{name} string" for name in names), CSV_QUOTING
    )
    # The lambda binds the parsed record, so that it is parsed once and not once per cell.
    cells = transform(array(parsed), lambda row: array(*(row[name] for name in names)))[
        0
    ]
    needs_fallback = record.contains("\uffff") | record.startswith("\ufeff")
    return when(needs_fallback, split_cells(record, ",")).otherwise(cells)


def count_character(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character in a string."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def count_cells(record: Column) -> Column:
    """Count the cells in a CSV record."""
    return size(split(regexp_replace(record, '"[^"]*+"', ""), ","))


def capitals(text: Column) -> Column:
    """Uppercase ASCII letters only, so the result does not depend on Unicode tables."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, upper(text)).otherwise(
        translate(text, ascii_lowercase, ascii_uppercase)
    )


def normalize_text(text: Column) -> Column:
    """Uppercase ASCII letters, collapse each run of spaces, tabs and non-breaking spaces to one space, and trim."""
    return trim(regexp_replace(capitals(text), "[ \t\u00a0]{2,}|[\t\u00a0]", " "))
