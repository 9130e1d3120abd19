"""Plain SQL equivalents of the reports, which the tests run in DuckDB."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_FRAGMENTS_DIR = Path(__file__).parent / "sources" / "sql"


def load_equivalent_sql(report: Callable) -> str | None:
    """Load ``sql/<name>.sql`` from the report's directory, or return None if it does not exist.

    Each ``${name}`` placeholder expands to the shared fragment ``loglake/sources/sql/<name>.sql``.
    """
    path = Path(inspect.getfile(report)).parent / "sql" / f"{report.__name__}.sql"
    return _expand_fragments(path) if path.exists() else None


def _expand_fragments(path: Path) -> str:
    sql = path.read_text(encoding="utf-8").rstrip()
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: _expand_fragments(_FRAGMENTS_DIR / f"{match[1]}.sql"),
        sql,
    )
