"""Reference SQL (DuckDB dialect) stating what the feed queries return.

Each ``NAME.sql`` computes the result of the query ``NAME`` over views named
like the tables. ``{other}`` includes ``other.sql`` as a subquery, and
``{other|a=b}`` includes it with every ``{a}`` inside read from ``b.sql``.
Tests run these on DuckDB and compare them with the Spark queries.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent
_REF = re.compile(r"\{([a-z][a-z_0-9]*)((?:\|[a-z_0-9]+=[a-z_0-9]+)*)\}")


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def load(name: str, subst: dict[str, str] | None = None) -> str:
    """The SQL text of ``name`` with its includes expanded."""
    subst = dict(subst or {})
    text = (_DIR / f"{subst.get(name, name)}.sql").read_text()

    def expand(m: re.Match) -> str:
        inner = dict(subst)
        for pair in filter(None, m.group(2).split("|")):
            k, v = pair.split("=")
            inner[k] = v
        return load(m.group(1), inner)

    return _REF.sub(expand, text)
