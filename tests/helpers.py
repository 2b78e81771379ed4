"""Comparing DataFrames in tests."""

from __future__ import annotations

import math


def rows_of(df):
    """Order-free multiset of a DataFrame's rows, with NaN made comparable."""
    def fix(v):
        if isinstance(v, float) and math.isnan(v):
            return "NaN"
        if isinstance(v, list):
            return tuple(fix(x) for x in v)
        if hasattr(v, "asDict"):
            return tuple(fix(x) for x in v)
        if isinstance(v, dict):
            return tuple(sorted((k, fix(x)) for k, x in v.items()))
        return v

    return sorted((tuple(fix(x) for x in r) for r in df.collect()), key=repr)
