"""Reference SQL for some jobs, as independent statements of what they return.

Each ``sql/NAME.sql`` file states one job's result in plain SQL over the raw
tables (registered as views under their own names), for DuckDB.  Files whose
name starts with ``_`` hold shared steps, spliced in where ``{stops}``,
``{drivers}`` or ``{summaries}`` appear.
"""

from __future__ import annotations

from importlib import resources

_SHARED = {"stops": "_stops.sql", "drivers": "_drivers.sql", "summaries": "_summaries.sql"}


def _text(name: str) -> str:
    return resources.files("pitwall.plans").joinpath("sql", name).read_text(encoding="utf-8")


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name`` with shared steps filled in."""
    sql = _strip_comments(_text(f"{name}.sql"))
    for key, file in _SHARED.items():
        token = "{" + key + "}"
        if token in sql:
            sql = sql.replace(token, _strip_comments(_text(file)).strip())
    return sql.strip()


def reference_names() -> list[str]:
    """Jobs that have a reference SQL file."""
    folder = resources.files("pitwall.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))
