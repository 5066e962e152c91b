"""Row-set comparison with a tolerance for floating point."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def same_rows(spark_rows, duck_rows, rel: float = 1e-6) -> list[str]:
    """Compare two row lists as multisets; floats compare with a relative tolerance."""
    def key(r):
        return tuple((x is None, str(type(x).__name__), str(_norm(x, 4))) for x in r)

    a = sorted((tuple(_norm(x, 12) for x in r) for r in spark_rows), key=key)
    b = sorted((tuple(_norm(x, 12) for x in r) for r in duck_rows), key=key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs reference {len(b)}")
    for ra, rb in zip(a, b):
        if not all(_close(x, y, rel) for x, y in zip(ra, rb)):
            problems.append(f"spark {ra} != reference {rb}")
            if len(problems) > 5:
                break
    return problems
