"""Reference implementations of the jobs in DuckDB SQL, used by the tests to verify results.

``<job>.sql`` may reference the views in ``shared/``, which are prepended as CTEs.
"""

import re
from importlib.resources import files

# In dependency order: each view may reference those listed before it.
_VIEWS = (
    "line_facts",
    "log_lines",
    "records",
    "startups",
    "expiring_emissions",
    "last_saves",
    "partition_bounds",
    "device_days",
    "titles",
    "movie_writes",
    "requests",
)


def with_views(query: str) -> str:
    """Prepend the shared views that ``query`` uses as CTEs, so it needs only the input tables."""
    ctes: list[str] = []
    for name in reversed(_VIEWS):
        if re.search(rf"\b(FROM|JOIN) {name}\b", "\n".join([query, *ctes])):
            view_sql = files(__name__).joinpath("shared", f"{name}.sql").read_text()
            ctes.insert(0, f"{name} AS MATERIALIZED (\n{view_sql})")
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})" if ctes else query
    )


def load_statement(job: str) -> str:
    return with_views(files(__name__).joinpath(f"{job}.sql").read_text())


def load_statements() -> dict[str, str]:
    """Load all available reference queries, keyed by job name."""
    file_names = sorted(
        entry.name for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return {
        job: load_statement(job)
        for job in (name.removesuffix(".sql") for name in file_names)
    }
