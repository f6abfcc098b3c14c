"""Reference SQL queries, run in DuckDB to independently verify job results."""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files("vaultloom.plans") / "sql"


def expected_sql(name: str) -> str:
    """Load `sql/<name>.sql`, recursively inlining each `{other}` file reference as a subquery."""
    template = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"({expected_sql(match[1])})", template
    )


def has_expected_sql(name: str) -> bool:
    """Return whether the job has a reference query. These queries do not cover hash key values."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()
