"""Reference SQL for DuckDB, used to check the Spark plans against a second engine.

Each ``<query>.sql`` file beside this module holds the final part of one
query; ``warehouse_views.sql`` holds the warehouse built from the feed tables
as common table expressions, shared by all of them. The SQL expects the feed
tables as views named after them.
"""

from __future__ import annotations

from importlib import resources

_PRELUDE = "warehouse_views.sql"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """The complete DuckDB query for ``name``."""
    return _strip_comments(_read(_PRELUDE)).rstrip() + ",\n" + _strip_comments(_read(f"{name}.sql"))


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name != _PRELUDE)


def reference_queries() -> dict[str, str]:
    return {name: reference_sql(name) for name in available()}
