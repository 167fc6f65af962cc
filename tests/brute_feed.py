"""Plain-Python version of the feed jobs."""

from __future__ import annotations

import json


def parse(record):
    try:
        o = json.loads(record)
    except Exception:
        return None
    return o if isinstance(o, dict) else None

