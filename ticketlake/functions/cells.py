"""Safe casts for string columns: values that cannot be parsed exactly become null instead of failing the load.

Spark's built-in casts accept much more than the source's formats (`7.0`, `1e3d`, `NaN`, dates without a time), so each
cast is guarded by a regex. The patterns end in `\\z` because `$` would allow a trailing newline. The expressions are
SQL strings because they are applied to dozens of columns at once, and a string reaches the JVM in a single call.
"""

from pyspark.sql.types import DoubleType, LongType, StructField, TimestampNTZType

from ticketlake.schema import NULL_TOKENS

DECIMAL_PATTERN = "[+-]?(?:[0-9]++(?:[.][0-9]*+)?|[.][0-9]++)(?:[eE][+-]?[0-9]++)?"

# Patterns a value must match to be cast. Timestamps look like 2024-05-17T08:30:00.000; numbers may be space-padded.
_PATTERNS = {
    TimestampNTZType(): "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}",
    LongType(): " *[+-]?[0-9]+ *",
    DoubleType(): f" *{DECIMAL_PATTERN} *",
}


def null_if_missing_sql(name: str) -> str:
    """Return SQL that replaces the source's null tokens with null and leaves other values unchanged."""
    return f"IF(`{name}` IN {NULL_TOKENS}, NULL, `{name}`)"


def cast_field_sql(field: StructField) -> str:
    """Return SQL that casts the string column named `field.name` to the field's data type."""
    if field.dataType not in _PATTERNS:
        return null_if_missing_sql(field.name)
    cast_expr = f"TRY_CAST(`{field.name}` AS {field.dataType.simpleString()})"
    is_valid = rf"`{field.name}` RLIKE r'^{_PATTERNS[field.dataType]}\z'"
    if field.dataType == DoubleType():
        is_valid += f" AND ABS({cast_expr}) < DOUBLE('Infinity')"
    return f"IF({is_valid}, {cast_expr}, NULL)"
