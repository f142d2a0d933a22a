"""Reference SQL queries for validating job output with DuckDB on sample data.

Each package keeps its queries in its ``sql`` directory. They reference the raw tables by name. A
``-- uses: a, b`` line declares dependencies on other queries, which are included as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path
from string import Template

from spokehouse.functions.crypto import hmac_padded_keys
from spokehouse.privacy.names import FIRST_NAMES, LAST_NAMES

STATEMENTS = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def crosscheck_sql(name: str, key: str | None = None) -> str:
    """Return the named statement as one self-contained query. ``key`` is required if it uses keyed hashes."""
    return with_dependencies(STATEMENTS[name].read_text(encoding="utf-8"), key)


def with_dependencies(statement: str, key: str | None = None) -> str:
    """Prepend a statement's transitive dependencies as CTEs and substitute the template variables."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for name in line.split(", "):
                body = STATEMENTS[name].read_text(encoding="utf-8")
                collect_dependencies(body)
                dependencies.setdefault(name, body)

    collect_dependencies(statement)
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    template_vars = {"last_names": list(LAST_NAMES), "first_names": list(FIRST_NAMES)}
    if key is not None:
        template_vars["inner_key"], template_vars["outer_key"] = (
            block.hex() for block in hmac_padded_keys(key)
        )
    return Template(
        f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)" if dependencies else statement
    ).substitute(template_vars)
