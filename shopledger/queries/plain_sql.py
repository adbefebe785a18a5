"""DuckDB SQL reference implementations of the queries, run against the dataset's tables.

The statements in ``sql/`` are deliberately naive: they enumerate every pair and sort every group,
so they are an independent test of the Spark jobs. A ``-- uses: a, b`` line includes other
statements as CTEs, and ``$(a)`` inlines one as a subquery. ``$missing`` and ``$padding`` expand to
the null markers and whitespace characters used to clean raw text.
"""

from __future__ import annotations

import re
from pathlib import Path
from string import Template

from shopledger.functions.raw_text import NULL_MARKERS, WHITESPACE_CHARS

_SQL_DIR = Path(__file__).with_name("sql")
_RAW_TEXT_RULES = {
    "missing": "(" + ", ".join(f"'{marker}'" for marker in NULL_MARKERS) + ")",
    "padding": "("
    + " || ".join(f"chr({ord(character)})" for character in WHITESPACE_CHARS)
    + ")",
}


def load_sql_statements() -> dict[str, str]:
    """Return the fully expanded reference SQL for each query that has it, keyed by query name."""
    templates = {path.stem: path.read_text() for path in _SQL_DIR.rglob("*.sql")}

    def expand_sql(name: str) -> str:
        directives = re.findall(r"^-- uses: (.+)$", templates[name], re.MULTILINE)
        dependencies = [
            dep for directive in directives for dep in directive.split(", ")
        ]
        sql = re.sub(
            r"\$\((\w+)\)", lambda match: f"(\n{expand_sql(match[1])})", templates[name]
        )
        if not dependencies:
            return sql
        ctes = ",\n".join(f"{dep} AS (\n{expand_sql(dep)})" for dep in dependencies)
        return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"

    return {
        path.stem: Template(expand_sql(path.stem)).substitute(_RAW_TEXT_RULES)
        for path in sorted(_SQL_DIR.glob("*.sql"))
    }
