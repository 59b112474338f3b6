"""Row comparison between Spark results and other engines or brute-force Python."""

from __future__ import annotations

import datetime as dt
import math


def norm_value(v):
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) + 0.0
    if hasattr(v, "asDict"):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows) -> list[tuple]:
    out = [tuple(norm_value(x) for x in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def assert_same_rows(actual, expected, label: str = "") -> None:
    a, e = norm_rows(actual), norm_rows(expected)
    if a != e:
        missing = [r for r in e if r not in a][:5]
        extra = [r for r in a if r not in e][:5]
        raise AssertionError(f"{label}: {len(a)} rows vs {len(e)} expected; missing {missing}; extra {extra}")
