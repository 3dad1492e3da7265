"""Reference DuckDB SQL that defines what each job returns with its default arguments.

The files live in `sql` directories next to the jobs. They share no code with the jobs and are not
written for scale, which makes them an independent check. A `-- uses: a, b as c` line declares
other files that a definition depends on; these are inlined as CTEs.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the named result has a SQL definition. Not all are expressible in SQL."""
    return name in _files()


def get_sql_definition(name: str) -> str:
    """Return a self-contained query over the source tables, with dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def load_sql(file_stem: str) -> str:
        sql = _files()[file_stem].read_text(encoding="utf-8")
        for directive in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in directive.split(", "):
                source, _, alias = dependency.partition(" as ")
                if (alias or source) not in ctes:
                    ctes[alias or source] = load_sql(source)
        return sql

    query = load_sql(name)
    if not ctes:
        return query
    cte_sql = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})"
