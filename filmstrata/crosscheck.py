"""Plain SQL statements of what the jobs compute, for checking their results with DuckDB.

Each package keeps its statements in its `sql` folder. They favour obviousness over speed, read
the input tables by name, and include one another as `${name}`.
"""

import re
from pathlib import Path

_STATEMENTS = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def statement_names() -> list[str]:
    """The names of all statements."""
    return sorted(_STATEMENTS)


def statement(name: str) -> str:
    """The statement called `name`, complete with everything it includes."""
    return expand_subqueries(_STATEMENTS[name].read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace every `${name}` in `sql` by that statement, as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda included: f"(\n{statement(included[1])})", sql)
