"""Load the reference ``.sql`` files used to validate query results against DuckDB.

They favour readability over scalability and share no code with the Spark jobs.
"""

import re
from importlib.resources import files

# Views in ``plans/sql`` that a statement may reference. Each may depend on those listed before it.
SHARED_VIEWS = (
    "served_matches",
    "served_deliveries",
    "served_players",
    "match_records",
    "ball_records",
    "player_records",
    "current_matches",
    "current_balls",
    "current_players",
    "task_logs",
    "landed_lines",
)


def load_sql_spec(package: str, name: str) -> str:
    """Load a package's ``sql/<name>.sql`` as a single statement over a data directory's tables."""
    return with_shared_views(_read_sql_file(package, name))


def with_shared_views(statement: str) -> str:
    """Prepend the shared views that the statement depends on as CTEs."""
    ctes = []
    for view in reversed(SHARED_VIEWS):
        if any(re.search(rf"\b{view}\b", sql) for sql in (statement, *ctes)):
            ctes.insert(0, f"{view} AS (\n{_read_sql_file('stumpline.plans', view)})")
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"


def _read_sql_file(package: str, name: str) -> str:
    return files(package).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
