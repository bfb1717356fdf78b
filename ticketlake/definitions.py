"""Reference SQL definitions of the built-in queries, in DuckDB's dialect.

Each package stores them in its `sql` folder. They specify a query's result as simply as possible, without optimising
for scale, and the tests compare the Spark jobs against them. `${name}` inlines another definition as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a SQL definition. Estimates, samples and models cannot be specified in SQL."""
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Return the definition as one self-contained statement over views named after the input tables."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{load_sql_definition(match[1])})",
        _SQL_FILES[name].read_text("utf-8"),
    )
