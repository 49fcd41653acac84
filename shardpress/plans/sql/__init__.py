"""Answer SQL for the queries whose answer plain SQL can state, one ``.sql`` file each.

The files run on DuckDB over the loader's tables, registered as views under their table
names; the tests compare each Spark query with its SQL. A line ``-- include: NAME`` is
replaced by the shared fragment ``_NAME.sql`` (common table expressions used by several).
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(os.path.abspath(__file__))
_INCLUDE = re.compile(r"^-- include: (\w+)\s*$", re.M)


def _read(name: str) -> str:
    with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
        return fh.read()


def answer_sql() -> dict[str, str]:
    """Query name to SQL text."""
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql") and not name.startswith("_"):
            text = _INCLUDE.sub(lambda m: _read(f"_{m.group(1)}.sql").rstrip(), _read(name))
            out[name[:-4]] = text
    return out
