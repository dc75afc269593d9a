"""DuckDB reference SQL for the reports, used by the tests to check the Spark jobs.

Each ``sql/<report>.sql`` file is the final query of one report, written against
the shared clean views of ``sql/clean_views.sql`` (a ``WITH`` list over the raw
tabs registered under their own names).  :func:`reference_sql` joins the two.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("stockroom.plans").joinpath("sql", name).read_text(encoding="utf-8")


def reference_sql() -> dict[str, str]:
    """Report name -> complete DuckDB statement."""
    folder = resources.files("stockroom.plans").joinpath("sql")
    if not folder.joinpath("clean_views.sql").is_file():
        return {}
    prelude = _read("clean_views.sql").rstrip().rstrip(",")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql") and entry.name != "clean_views.sql":
            body = entry.read_text(encoding="utf-8").strip().rstrip(";")
            out[entry.name[: -len(".sql")]] = f"{prelude}\n{body}"
    return out
