"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal



def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(x) for x in rec) for rec in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, duck_rel, ignore=("created_at",)) -> int:
    """Assert equal column names (in order, ignoring ``ignore``) and equal row multisets."""
    s = spark_df.drop(*[c for c in ignore if c in spark_df.columns])
    keep = [i for i, c in enumerate(duck_rel.columns) if c not in ignore]
    right_cols = [duck_rel.columns[i] for i in keep]
    assert s.columns == right_cols, (s.columns, right_cols)
    a = rows_of(tuple(r) for r in s.collect())
    b = rows_of(tuple(r[i] for i in keep) for r in duck_rel.fetchall())
    if a != b:
        only_a = [r for r in a if r not in b][:5]
        only_b = [r for r in b if r not in a][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; spark only {only_a}; sql only {only_b}")
    return len(a)
