"""Check that every built-in query has a docstring and is listed in the README."""

import inspect
from pathlib import Path

from ticketlake.catalog import discover_queries


def test_readme_lists_every_query_summary():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    for name, query in discover_queries().items():
        summary, _, details = inspect.getdoc(query).partition("\n\n")
        assert details and f"| `{name}` | {summary} |" in readme
