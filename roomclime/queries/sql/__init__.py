"""Reference implementations of the queries in DuckDB SQL, for testing and not built to scale.

Each file contains one ``SELECT`` over views named after the tables. A directive such as
``-- uses: valid_readings, hourly_rollup`` makes other files' results available as CTEs, and
``valid_readings = valid_uploads`` in that directive substitutes the second result for the first.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str, *extra_dirs: Path) -> str:
    """Load ``<name>.sql`` as a self-contained statement, with its dependencies as CTEs."""
    search_dirs = (*extra_dirs, Path(__file__).parent)
    ctes: dict[str, str] = {}

    def register_cte(alias: str, source: str) -> None:
        paths = [
            path
            for folder in search_dirs
            if (path := folder / f"{source}.sql").exists()
        ]
        if not paths:
            raise FileNotFoundError(f"{source}.sql")
        sql = paths[0].read_text(encoding="utf-8")
        for dependency in (
            ",".join(_USES_PATTERN.findall(sql)).replace(" ", "").split(",")
        ):
            dep_alias, _, dep_source = dependency.partition("=")
            if dep_alias and dep_alias not in ctes:
                register_cte(dep_alias, dep_source or dep_alias)
        ctes[alias] = sql

    register_cte(name, name)
    cte_sql = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
