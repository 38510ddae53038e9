"""Reference SQL (DuckDB dialect) stating what the table queries return.

Each ``<name>.sql`` file is one query over the raw tables, registered as
views under their table names. A file may use the clean flight table by
naming ``clean_flights`` (or ``clean_flights_wrapped``), or one report per leg
by naming ``current_legs``; :func:`reference_sql` then prepends the
definitions as common table expressions.
"""

from __future__ import annotations

from importlib import resources

_SHARED = ("clean_flights", "clean_flights_wrapped", "current_legs")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")


def _uses(body: str, shared: str) -> bool:
    return shared in body.replace(f"{shared}_", "")


def compose(name: str) -> str:
    """The self-contained SQL for ``name``, with the shared tables it uses defined inline."""
    return with_shared_tables(_read(name), name)


def with_shared_tables(body: str, name: str = "") -> str:
    """``body`` with the shared tables it names (such as ``clean_flights``) defined inline."""
    body = body.strip().rstrip(";")
    needed = {s for s in _SHARED if s != name and _uses(body, s)}
    # Shared tables may build on earlier ones; close over those in order.
    for s in reversed(_SHARED):
        if s in needed:
            needed |= {t for t in _SHARED if t != s and _uses(_read(s), t)}
    used = [s for s in _SHARED if s in needed]
    if not used:
        return body
    ctes = ",\n".join(f"{s} AS (\n{_read(s)}\n)" for s in used)
    if body.lstrip().upper().startswith("WITH "):
        return f"WITH {ctes},\n{body.lstrip()[5:]}"
    return f"WITH {ctes}\n{body}"


def reference_sql() -> dict[str, str]:
    """Every query that has reference SQL, by query name."""
    names = sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
    return {n: compose(n) for n in names if n not in _SHARED}
