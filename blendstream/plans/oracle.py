"""DuckDB SQL stating the expected result of jobs, for testing them.

Each job with a SQL statement has a ``.sql`` file of the same name in
``plans/sql``.  Files may start with the shared decoding CTEs by the marker
``-- uses: NAME``; :func:`oracle_queries` expands them into one statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _expand(text: str) -> str:
    ctes = []
    body_lines = []
    for line in text.splitlines():
        if line.startswith("-- uses: "):
            for name in line[len("-- uses: "):].split(","):
                ctes.append((SQL_DIR / "common" / f"{name.strip()}.sql").read_text().strip().rstrip(","))
        else:
            body_lines.append(line)
    body = "\n".join(body_lines).strip()
    if not ctes:
        return body
    if body.upper().startswith("WITH RECURSIVE "):
        return "WITH RECURSIVE " + ",\n".join(ctes) + ",\n" + body[len("WITH RECURSIVE "):]
    if body.upper().startswith("WITH "):
        body = body[5:]
        return "WITH " + ",\n".join(ctes) + ",\n" + body
    return "WITH " + ",\n".join(ctes) + "\n" + body


def oracle_queries() -> dict[str, str]:
    """Job name to a single DuckDB statement."""
    return {p.stem: _expand(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))}
