"""SQL statements that state what some queries return, for checking them with another engine.

Each statement lives in a ``.sql`` file beside the code of its query and reads
the raw tables under their own names (``subscription_events``, ...).  They are
written for DuckDB.
"""

from __future__ import annotations

from functools import cache
from importlib import resources

_PACKAGES = (
    "subscope.operators.reports",
    "subscope.operators.overview",
    "subscope.operators.lifecycle",
    "subscope.operators.forecast",
    "subscope.sources",
)


@cache
def statements() -> dict[str, str]:
    """Query name -> SQL text, for every query that has a statement."""
    found: dict[str, str] = {}
    for package in _PACKAGES:
        try:
            root = resources.files(package)
        except ModuleNotFoundError:
            continue
        for entry in root.iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return found


def statement(name: str) -> str:
    return statements()[name]
