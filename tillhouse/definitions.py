"""Reference SQL definitions of the library's results, in the DuckDB dialect.

Each package stores its definitions in its ``sql`` directory. They favour clarity over scalability,
and the tests compare the Spark jobs against them. A definition reads the raw exports through views
of the same names, and can reference any other definition by its file name.
``parse_time(column)`` is a macro that expands to strict date string parsing.
"""

import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path

_TABLE_REFERENCE = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_PARSE_TIME = re.compile(r"parse_time\(([\w.]+)\)")

# A string matches a format only if it round-trips: formatting the parsed timestamp must reproduce it exactly.
_STRICT_PARSE_SQL = """list_filter(
    [try_strptime(\\1, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%d/%m/%Y'])],
    lambda t: year(t) > 0
        AND \\1 IN (strftime(t, '%Y-%m-%d'), strftime(t, '%Y-%m-%d %H:%M:%S'), strftime(t, '%d/%m/%Y'))
)[1]"""


@cache
def _load_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def has_definition(name: str) -> bool:
    """Return whether ``name`` has a reference SQL definition. Estimates and fitted models do not."""
    return name in _load_definitions()


def build_definition_sql(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Build a self-contained query for ``name``. ``overrides`` maps definition names to replacement SQL."""
    definitions = {**_load_definitions(), **(overrides or {})}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in _TABLE_REFERENCE.findall(definitions[cte_name]):
            if dependency in definitions and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = (
            f"{cte_name} AS (\n{_PARSE_TIME.sub(_STRICT_PARSE_SQL, definitions[cte_name])}\n)"
        )

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
