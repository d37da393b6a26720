"""Small helpers for building observation tables and comparing results."""

from __future__ import annotations

import math
from collections import Counter

from roadscan.sources.csvlines import observation_schema


def vehicles(spark, rows):
    """A vehicle table from (id, x, y, speed, lane, time) tuples; angle and pos are filler."""
    full = [(i, x, y, 0.0, s, 0.0, lane, t) for (i, x, y, s, lane, t) in rows]
    return spark.createDataFrame(full, observation_schema("vehicle"))


def norm(row, places=6):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append("nan" if math.isnan(v) else round(v, places))
        else:
            out.append(v)
    return tuple(out)


def bag(rows, places=6):
    return Counter(norm(tuple(r), places) for r in rows)
