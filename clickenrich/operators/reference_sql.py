"""Reference SQL of the queries whose result is fully determined.

Each ``sql/<query>.sql`` file states, in plain SQL over the four log tables
(``hits``, ``visits``, ``actions``, ``notifications``), what the query of the
same name returns. The tests run it in DuckDB and compare it with the Spark
job. Shared parts live in ``sql/_<part>.sql`` and are inserted where the text
says ``{<part>}``.
"""

from __future__ import annotations

from importlib import resources

_PARTS = ("parsed_messages", "current_state", "visit_half")


def _read(name: str) -> str:
    return resources.files("clickenrich.operators").joinpath("sql", f"{name}.sql").read_text()


def reference_sql(query: str) -> str:
    """The reference SQL of ``query``, with its shared parts filled in."""
    text = _read(query)
    for part in _PARTS:
        marker = "{" + part + "}"
        if marker in text:
            body = "\n".join(line for line in _read(f"_{part}").splitlines() if not line.startswith("--"))
            text = text.replace(marker, body)
    return text


def queries_with_reference_sql() -> list[str]:
    folder = resources.files("clickenrich.operators").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))
