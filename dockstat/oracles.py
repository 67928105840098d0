"""Expected-result SQL (DuckDB dialect) that states what a query returns.

Each query's SQL lives in ``<query>.sql`` beside the module that implements
it. Its first line names the shared fragments it builds on (the ``WITH``
clauses of ``delivered_trips.sql``, ``raw_lines.sql``, ``stored_logs.sql`` and
``profile_docs.sql``); :func:`sql_for` joins them into one statement that runs
over views named after the delivered tables. The SQL is written independently
of the Spark code so the two can check each other.
"""

import re
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_FOLDERS = ("operators", "plans", "sources", "streaming")
_FRAGMENTS = {
    "delivered_trips": "plans",
    "raw_lines": "sources",
    "stored_logs": "sources",
    "profile_docs": "sources",
}
_AFTER = re.compile(r"\(after the ([\w ]+?) fragments?\)")


def _query_files():
    for folder in _FOLDERS:
        for path in sorted((_ROOT / folder).glob("*.sql")):
            if path.stem not in _FRAGMENTS:
                yield path


def sql_for(path: Path) -> str:
    text = path.read_text()
    header, _, body = text.partition("\n")
    found = _AFTER.search(header)
    names = found.group(1).split(" and ") if found else []
    parts = []
    for i, name in enumerate(names):
        fragment = (_ROOT / _FRAGMENTS[name] / f"{name}.sql").read_text()
        fragment = "\n".join(line for line in fragment.splitlines() if not line.startswith("--"))
        if i > 0:
            fragment = re.sub(r"^\s*WITH\s", ", ", fragment, count=1)
        parts.append(fragment)
    parts.append(body)
    return "\n".join(parts)


def by_query() -> dict:
    """Query name -> complete DuckDB SQL."""
    return {path.stem: sql_for(path) for path in _query_files()}
