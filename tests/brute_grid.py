"""Plain-Python versions of the grid snapshot jobs, one snapshot at a time."""

from __future__ import annotations

import json
import math
import re


def is_nan(v):
    return isinstance(v, float) and math.isnan(v)


def blank(rec, c):
    v = rec.get(c)
    return c not in rec or v is None or v == "" or is_nan(v)


def parse_row(s):
    try:
        o = json.loads(s)
    except Exception:
        return None
    return o if isinstance(o, dict) else None


def key_value(t, rec):
    if rec is None:
        return None
    v = rec.get(f"{t}_id")
    return v if isinstance(v, str) and v != "" else None
