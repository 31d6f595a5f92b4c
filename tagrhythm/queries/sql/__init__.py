"""DuckDB SQL reference implementations of the queries, which the tests compare with the Spark results.

Each ``<name>.sql`` is a single ``SELECT``. It may read the input tables and reference another file's
result as ``{other}``. ``{other(readings=variant)}`` references that result with one of its inputs
overridden by the result of ``variant.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_STEP_REFERENCE_PATTERN = re.compile(r"\{(\w+)(?:\((\w+)=(\w+)\))?\}")


def names() -> list[str]:
    """List the names of all SQL definitions, including shared intermediate steps."""
    return sorted(
        path.name.removesuffix(".sql")
        for path in files(__name__).iterdir()
        if path.name.endswith(".sql")
    )


def _add_step(
    name: str, override: tuple[str, str] | None, steps: dict[str, str]
) -> str:
    """Add ``name`` to ``steps`` after its dependencies, and return its CTE name."""
    if override and name == override[0]:
        return _add_step(override[1], None, steps)

    def resolve_reference(match: re.Match[str]) -> str:
        return _add_step(
            match[1], (match[2], match[3]) if match[2] else override, steps
        )

    step = f"{name}_of_{override[1]}" if override else name
    if step not in steps:
        steps[step] = _STEP_REFERENCE_PATTERN.sub(
            resolve_reference,
            files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8"),
        )
    return step


def resolve_steps(name: str) -> dict[str, str]:
    """Return a query's named SQL steps in dependency order, ending with the query itself."""
    steps: dict[str, str] = {}
    _add_step(name, None, steps)
    return steps


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a query, with one CTE per step."""
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{sql})" for step, sql in resolve_steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
