"""Reference SQL statements for validating query results with DuckDB.

Each package keeps its statements in a ``sql`` folder. Statements refer to dataset tables by name.
``${name}`` includes another statement, and ``${as_of}`` expands to the report date.
"""

import re
from datetime import date
from pathlib import Path

from hirelake.dataset import SNAPSHOT_DATE

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a statement with this name exists."""
    return name in _SQL_FILES


def render_statement(name: str, as_of: date = SNAPSHOT_DATE) -> str:
    """Render the named statement as a single self-contained SELECT."""

    def expand_placeholder(match: re.Match) -> str:
        return (
            f"DATE '{as_of}'"
            if match[1] == "as_of"
            else render_statement(match[1], as_of)
        )

    template = re.sub(r"(?m)^--.*\n", "", _SQL_FILES[name].read_text(encoding="utf-8"))
    return re.sub(r"\$\{(\w+)\}", expand_placeholder, template)
