"""Reference SQL definitions of the reports, in the DuckDB dialect.

Each definition lives in the `sql` directory next to its Spark implementation and specifies the
expected result as simply as possible, without regard for scale. The queries run against views named
after the source tables. Tests validate the Spark output against them.

A file can declare dependencies with a `-- uses: a, b` line, and can expand a template once per
shop-floor measure with the syntax `{{ sum(@) AS @ }}`.
"""

import re
from functools import cache
from pathlib import Path

from backsight.plans.shopfloor.activity import MEASURE_NAMES

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_MEASURE_TEMPLATE_PATTERN = re.compile(r"\{\{\s*(.+?)\s*\}\}", re.DOTALL)


@cache
def definition_files() -> dict[str, Path]:
    """Return the path of each SQL definition, keyed by name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.rglob("sql/*.sql"))
    }


def build_definition_sql(name: str) -> str:
    """Build a self-contained query for the named definition, with its dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{_render_sql(cte_name)})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _render_sql(name: str) -> str:
    template = definition_files()[name].read_text(encoding="utf-8")
    return _MEASURE_TEMPLATE_PATTERN.sub(
        lambda match: ", ".join(match[1].replace("@", m) for m in MEASURE_NAMES),
        template,
    )


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep.strip()
        for line in _USES_PATTERN.findall(_render_sql(name))
        for dep in line.split(",")
    ]
    return [
        resolved_dep
        for dep in direct_deps
        for resolved_dep in _resolve_dependencies(dep)
    ] + [name]
