"""Reference queries in plain DuckDB SQL, used to validate the Spark results independently.

Each statement lives in ``sql/<name>.sql`` next to the code it validates. It selects from the input tables and
from the statements listed as dependencies on its ``-- uses:`` line.
"""

from pathlib import Path

_USES_PREFIX = "-- uses:"


def build_statement(name: str) -> str:
    """Build a self-contained SELECT over the input tables, with dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    (sql_path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    sql = sql_path.read_text(encoding="utf-8")
    ctes = {}
    for line in sql.splitlines():
        if line.startswith(_USES_PREFIX):
            for dependency in line.removeprefix(_USES_PREFIX).split():
                ctes |= _resolve_dependencies(dependency)
    return ctes | {name: sql}
