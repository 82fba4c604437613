"""Reference implementations of the queries in DuckDB SQL, used for testing.

Each statement is stored in the ``sql`` directory of its query's package. A ``-- uses: a, b``
directive includes other statements as CTEs with those names; ``a as c`` aliases one as ``c`` to
shadow a source table.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Return the named SQL with its dependencies as CTEs, so it needs only the source tables."""
    ctes = ",\n".join(
        f"{alias} AS (\n{sql})" for alias, sql in _resolve_dependencies(name).items()
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_read_sql(name)})" if ctes else _read_sql(name)
    )


def _read_sql(name: str) -> str:
    (path,) = _PACKAGE.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL of each transitive dependency, keyed by alias, in topological order."""
    ctes: dict[str, str] = {}
    for directive in re.findall(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE):
        for entry in directive.split(", "):
            dependency, _, alias = entry.partition(" as ")
            ctes |= {
                **_resolve_dependencies(dependency),
                alias or dependency: _read_sql(dependency),
            }
    return ctes
