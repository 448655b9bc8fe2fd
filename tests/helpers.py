"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math


def _norm(value):
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(v) if not isinstance(v, float) else f"{v:.6g}") for v in row)


def close(a, b, rel=1e-9):
    a, b = _norm(a), _norm(b)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(got, expected, rel=1e-9):
    """Equal as multisets of rows, floats compared with a relative tolerance."""
    got = sorted((tuple(r) for r in got), key=_key)
    expected = sorted((tuple(r) for r in expected), key=_key)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(close(x, y, rel) for x, y in zip(g, e)), f"{g} != {e}"
