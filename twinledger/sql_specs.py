"""DuckDB SQL reference implementations of the exact queries, used by tests to verify results.

Each spec is a .sql file next to its query's code and refers to the input tables by name. The directive
`-- uses: a, b as c` includes specs a and b as CTEs, with b aliased to c. The first definition of
an alias takes precedence, which lets a spec override the dates used by its dependencies.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files(*folders: Path) -> dict[str, Path]:
    return {
        path.stem: path
        for folder in (Path(__file__).parent, *folders)
        for path in folder.rglob("*.sql")
    }


def has_spec(name: str, *folders: Path) -> bool:
    return name in _files(*folders)


def load_sql_spec(name: str, *folders: Path) -> str:
    """Return the named spec's SQL with its dependencies as CTEs. Specs in `folders` may depend on built-in specs."""
    ctes: dict[str, str] = {}

    def add_cte(spec_name: str, alias: str) -> None:
        sql = _files(*folders)[spec_name].read_text(encoding="utf-8")
        for directive in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for tokens in map(str.split, directive.split(",")):
                add_cte(tokens[0], tokens[-1])
        ctes.setdefault(alias, f"{alias} AS (\n{sql})")

    add_cte(name, name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
