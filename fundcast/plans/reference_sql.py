"""Reference SQL for the jobs whose result SQL can state.

Each ``<job>.sql`` file in this folder computes, in DuckDB over the raw
tables registered as views under their own names, what the job of that
name returns.  The tests run both and compare.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))
_SQL_DIR = _HERE


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every job that has a reference query."""
    out = {}
    if not os.path.isdir(_SQL_DIR):
        return out
    for name in sorted(os.listdir(_SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(_SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
