"""DuckDB SQL stating what some jobs return, one file per job.

Each ``<job>.sql`` runs over the landed tables registered as views under
their names and gives the job's rows; the tests compare the two.  Files whose
name starts with ``_`` hold shared common table expressions, spliced in where
a query names them as ``{{name}}``.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def _fragments() -> dict[str, str]:
    out = {}
    for p in _HERE.glob("_*.sql"):
        lines = [ln for ln in p.read_text().splitlines() if not ln.startswith("--")]
        out[p.stem[1:]] = "\n".join(lines).strip()
    return out


def oracle_queries() -> dict[str, str]:
    frags = _fragments()
    queries = {}
    for p in sorted(_HERE.glob("[!_]*.sql")):
        queries[p.stem] = re.sub(r"\{\{(\w+)\}\}", lambda m: frags[m.group(1)], p.read_text())
    return queries
