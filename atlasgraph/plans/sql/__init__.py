"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``<job>.sql`` file is one query over the raw tables registered as views
under their own names. A file may start with ``-- uses: a, b`` naming shared
CTE files of this folder, whose text is placed before it in one WITH clause.
The builds are tested against these statements on small inputs.
"""

from __future__ import annotations

import re
from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _header(text: str) -> list[str]:
    lines = []
    for line in text.lstrip().splitlines():
        if not line.startswith("--"):
            break
        lines.append(line)
    return lines


def _uses(text: str) -> list[str]:
    for line in _header(text):
        if line.startswith("-- uses:"):
            return [n.strip() for n in line[len("-- uses:"):].split(",") if n.strip()]
    return []


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """The full statement for job ``name``, with its shared CTEs inlined."""
    text = _read(name)
    ctes, seen = [], set()

    def add(dep: str) -> None:
        if dep in seen:
            return
        seen.add(dep)
        body = _read(dep)
        for sub in _uses(body):
            add(sub)
        ctes.append(_strip_comments(body).strip().rstrip(","))

    for dep in _uses(text):
        add(dep)
    main = _strip_comments(text).strip()
    if not ctes:
        return main
    opened = re.match(r"(?i)^WITH\s+", main)
    if opened:
        return "WITH " + ",\n".join(ctes) + ",\n" + main[opened.end():]
    return "WITH " + ",\n".join(ctes) + "\n" + main


def available() -> list[str]:
    out = []
    for entry in resources.files(__package__).iterdir():
        name = entry.name
        if name.endswith(".sql"):
            stem = name[:-4]
            text = entry.read_text()
            if "-- shared" not in _header(text):
                out.append(stem)
    return sorted(out)
