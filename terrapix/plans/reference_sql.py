"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each statement reads the delivered tables as views named after them.
"""

from __future__ import annotations

import os

_HERE = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def _load() -> dict[str, str]:
    found = {}
    if os.path.isdir(_HERE):
        for name in sorted(os.listdir(_HERE)):
            if name.endswith(".sql"):
                with open(os.path.join(_HERE, name)) as fh:
                    found[name[:-4]] = fh.read()
    return found


REFERENCE_SQL = _load()
