"""Reference SQL definitions of the job outputs, used to validate the Spark implementations.

Each package stores them in its ``sql`` directory. They are DuckDB queries over the input tables,
favour clarity over speed and are never run by a job. ``${name}`` references another definition.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def expand_definitions(sql: str) -> str:
    """Inline each ``${name}`` reference in ``sql`` as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{get_definition_sql(match[1])})", sql
    )


def get_definition_sql(name: str) -> str:
    """Return the SQL for ``name`` with all references expanded."""
    return expand_definitions(_SQL_FILES[name].read_text(encoding="utf-8"))
