"""Row-set comparison with a tolerance for floating point values."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v
    return v


def _key(row):
    out = []
    for v in row:
        v = _norm(v)
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 6):.6f}"))
        else:
            out.append((2, str(v)))
    return out


def _same(a, b, rel=1e-9, abs_tol=1e-9):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_rows_equal(actual, expected, ordered=False, context=""):
    """Equal as multisets (or as sequences when ``ordered``), floats within tolerance."""
    actual = [tuple(r) for r in actual]
    expected = [tuple(r) for r in expected]
    assert len(actual) == len(expected), f"{context}: {len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"{context}: row {i} width {len(a)} vs {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            assert _same(x, y), f"{context}: row {i} col {j}: {x!r} != {y!r}\n  got {a}\n  want {e}"
