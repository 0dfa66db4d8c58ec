"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

RAW_TABLES = ("race_calendar", "laps", "weather", "session_results", "session_drivers")
PACKAGE = Path(__file__).resolve().parent.parent / "pitwall"


def reference_sql() -> dict[str, str]:
    """Every reference query shipped beside the library code, by job name."""
    return {p.stem: p.read_text() for p in sorted(PACKAGE.rglob("*.sql"))}


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-7) -> list[str]:
    """Differences between two multisets of rows; floats match within ``rel``."""
    a = sorted((tuple(_norm(x) for x in r) for r in left), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in right), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"{len(a)} rows against {len(b)}")
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                    problems.append(f"{ra} != {rb}")
                    break
            elif x != y:
                problems.append(f"{ra} != {rb}")
                break
        if len(problems) > 5:
            break
    return problems
