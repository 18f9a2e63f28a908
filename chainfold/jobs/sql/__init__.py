"""Reference implementations of the jobs in plain DuckDB SQL, used by tests to verify results.

``<job>.sql`` is a single query over the exported tables and the CTEs defined in ``steps/``. A
``-- with <step> as <other>`` directive overrides one CTE with another, so the decoding CTEs can run
on different logs, rules or registries. Inside a CTE, the directive is scoped to that CTE. The SQL
is written for clarity and is not intended to scale.
"""

import re
from collections.abc import Mapping
from pathlib import Path

_FOLDER = Path(__file__).parent
_REPLACEMENT = re.compile(r"^-- with (\w+) as (\w+)$", re.MULTILINE)
_RELATION = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(path.stem for path in _FOLDER.glob("*.sql"))


def build_job_sql(job_name: str) -> str:
    """Build a self-contained SQL statement that returns a job's expected result."""
    return prepend_ctes((_FOLDER / f"{job_name}.sql").read_text())


def prepend_ctes(query: str, cte_overrides: Mapping[str, str] | None = None) -> str:
    """Prepend the CTEs that a query depends on, directly or transitively."""
    ctes = {path.stem: path.read_text() for path in (_FOLDER / "steps").glob("*.sql")}
    ctes |= {
        name: f"FROM {replacement}" for name, replacement in _REPLACEMENT.findall(query)
    }
    ctes |= cte_overrides or {}
    required_ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for name in _RELATION.findall(sql):
            if name not in ctes or name in required_ctes:
                continue
            if _REPLACEMENT.search(ctes[name]):
                required_ctes[name] = prepend_ctes(ctes[name])
            else:
                add_dependencies(ctes[name])
                required_ctes[name] = ctes[name]

    add_dependencies(query)
    required_ctes["answer"] = query
    cte_definitions = ",\n".join(
        f"{name} AS (\n{sql}\n)" for name, sql in required_ctes.items()
    )
    return f"WITH {cte_definitions}\nFROM answer"
