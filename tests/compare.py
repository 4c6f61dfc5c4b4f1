"""Comparison of Spark results with reference rows."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    return v


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str],
                     float_tol: float = 1e-9) -> None:
    """Multiset equality of rows on ``columns``; doubles within a relative tolerance."""
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = [tuple(_norm(x) for x in r) for r in actual[columns].itertuples(index=False)]
    e = [tuple(_norm(x) for x in r) for r in expected[columns].itertuples(index=False)]
    key = lambda r: tuple((x is None, "" if x is None else (x if not isinstance(x, float) else round(x, 6))) for x in r)
    a.sort(key=key)
    e.sort(key=key)
    for ra, re_ in zip(a, e):
        for x, y, c in zip(ra, re_, columns):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, f"{c}: {ra} vs {re_}"
                assert math.isclose(x, y, rel_tol=float_tol, abs_tol=float_tol), \
                    f"{c}: {ra} vs {re_}"
            else:
                assert x == y, f"{c}: {ra} vs {re_}"
