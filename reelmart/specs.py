"""Reference DuckDB queries that define each job's expected output from the input tables.

They favor clarity over scalability and share no code with the jobs, so tests can compare the two
implementations. Each query is a file in the ``sql`` folder next to its job. Within a file,
``{name}`` is a placeholder for the query with that name.
"""

import re
from pathlib import Path

_SQL_DIRS = tuple(
    Path(__file__).parent / package / "sql" for package in ("plans", "streaming")
)


def load_spec(name: str) -> str:
    """Load the named query and inline the queries it references."""
    for sql_dir in _SQL_DIRS:
        if (path := sql_dir / f"{name}.sql").exists():
            return expand_spec_references(path.read_text(encoding="utf-8"))
    raise KeyError(f"There is no statement called {name}")


def expand_spec_references(sql: str) -> str:
    """Replace each ``{name}`` placeholder in ``sql`` with the named query."""
    return re.sub(r"\{([a-z_]+)\}", lambda match: f"\n{load_spec(match[1])}", sql)
