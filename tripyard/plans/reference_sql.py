"""Reference SQL (DuckDB dialect) stating what each query returns, for tests.

Each ``<name>.sql`` file beside the query's module holds one query over the raw tables
registered as views under their own names.  ``@other@`` inside a file stands for the
text of ``other.sql`` as a subquery, so the models compose like the Spark plans do.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).resolve().parent
_SEARCH = [_HERE, _HERE.parent / "streaming"]


def sql_names() -> list[str]:
    names = []
    for folder in _SEARCH:
        names.extend(p.stem for p in folder.glob("*.sql"))
    return sorted(names)


def reference_sql(name: str) -> str:
    """The SQL of ``name`` with every ``@model@`` reference expanded."""
    for folder in _SEARCH:
        path = folder / f"{name}.sql"
        if path.exists():
            text = path.read_text()
            break
    else:
        raise KeyError(name)
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return re.sub(r"@(\w+)@", lambda m: f"({reference_sql(m.group(1))})", body)
