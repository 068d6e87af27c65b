"""Independent DuckDB reference SQL for cross-checking query results against the raw tables.

A query's reference SQL is the ``.sql`` file of the same name, next to its module. To avoid repetition,
a file can read the shared views below, apply shared steps such as ``cleaned(player_rows)``, and use
placeholders such as ``$RATINGS`` for the column lists in ``bootroom.columns``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from bootroom import columns

_PACKAGE = Path(__file__).parent
_STEPS = {
    "cleaned": _PACKAGE / "operators/cleaned_table.sql",
    "packed": _PACKAGE / "plans/cleaning/packed_ratings.sql",
}

# In dependency order: each view may reference earlier ones.
_VIEWS = (
    _PACKAGE / "operators/player_snapshots.sql",
    _PACKAGE / "operators/player_cells.sql",
    _PACKAGE / "sources/delivered_records.sql",
    _PACKAGE / "sources/delivered_headers.sql",
    _PACKAGE / "sources/delivered_cells.sql",
)


def _get_sql_path(query: Callable) -> Path:
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def has_sql(query: Callable) -> bool:
    """Return whether ``query`` has reference SQL. Estimates and models have none."""
    return _get_sql_path(query).is_file()


def build_sql(query: Callable) -> str:
    """Build a self-contained SQL statement that returns the expected rows of ``query``."""
    sql = _get_sql_path(query).read_text("utf-8")
    for view in reversed(_VIEWS):
        if view.stem in sql:
            sql = f"WITH {view.stem} AS (\n{view.read_text('utf-8')})\nSELECT * FROM (\n{sql})\n"
    sql = re.sub(rf"\b({'|'.join(_STEPS)})\((\w+)\)", _step, sql)
    return re.sub(
        r"\$([A-Z_]+)",
        lambda match: ", ".join(f"'{name}'" for name in getattr(columns, match[1])),
        sql,
    )


def _step(call: re.Match) -> str:
    return f"(\n{_STEPS[call[1]].read_text('utf-8').replace('$input', call[2])})"
