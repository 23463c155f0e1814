"""Reference SQL for the named queries, in DuckDB's dialect, over views named like the tables.

Each ``sql/<query>.sql`` states what a query returns in plain SQL, for
cross-checking the Spark plan on small tables. A line ``-- {part}`` at the top
stands for the shared fragment ``sql/_part.sql``.
"""

from __future__ import annotations

from importlib import resources

_DIR = resources.files("eddy.plans") / "sql"


def _expand(text: str) -> str:
    out = []
    for line in text.splitlines():
        s = line.strip()
        if s.startswith("-- {") and s.endswith("}"):
            out.append((_DIR / f"_{s[4:-1]}.sql").read_text(encoding="utf-8").rstrip())
        else:
            out.append(line)
    return "\n".join(out)


def reference_sql(name: str) -> str | None:
    """The reference SQL of query ``name``, or None when it has none."""
    f = _DIR / f"{name}.sql"
    return _expand(f.read_text(encoding="utf-8")) if f.is_file() else None


def all_reference_sql() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    names = sorted(p.name[:-4] for p in _DIR.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))
    return {n: reference_sql(n) for n in names}
