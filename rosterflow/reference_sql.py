"""Reference SQL for checking jobs: plain SQL (DuckDB dialect) stating what a job returns.

Each job that can be stated in SQL has a ``<job>.sql`` file beside the module that builds
it. The files read the stored tables as views under their table names. Queries over the
validated feed may use the views ``normalized_feed``, ``tagged_feed``, ``valid_feed`` and
``quarantine_feed`` defined in ``operators/feed_views.sql``; ``compose`` prepends them.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_FEED_VIEWS = ["normalized_feed", "tagged_feed", "valid_feed", "quarantine_feed", "collapsed_feed"]


def _find(name: str) -> Path:
    hits = sorted(_ROOT.rglob(f"{name}.sql"))
    if not hits:
        raise KeyError(name)
    return hits[0]


def available() -> list[str]:
    return sorted(p.stem for p in _ROOT.rglob("*.sql") if p.stem != "feed_views")


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def compose(name: str) -> str:
    """The complete SQL text of ``name``, with the feed views it uses prepended as CTEs."""
    body = _strip_comments(_find(name).read_text()).rstrip(";")
    if not any(re.search(rf"\b{v}\b", body) for v in _FEED_VIEWS):
        return body
    views = _strip_comments(_find("feed_views").read_text()).rstrip(";")
    if body[:4].upper() == "WITH":
        return f"WITH {views},\n{body[4:].lstrip()}"
    return f"WITH {views}\n{body}"
