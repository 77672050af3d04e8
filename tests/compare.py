"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import datetime as dt
import math

import numpy as np
import pandas as pd


def _cell(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is None else v.tz_convert(None)
    if hasattr(v, "tolist"):
        return str(v.tolist())
    return v


def normalise(df: pd.DataFrame, digits: int = 6) -> list[tuple]:
    cols = list(df.columns)
    out = []
    for row in df.itertuples(index=False):
        vals = []
        for v in row:
            if isinstance(v, np.generic):
                v = v.item()
            if v is pd.NA or v is pd.NaT:
                v = None
            elif isinstance(v, (int,)) and not isinstance(v, bool):
                v = float(v)
            vals.append(_cell(v, digits))
        out.append(tuple(vals))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t)), cols


def assert_same(spark_df, duck_df, digits: int = 6):
    a, ca = normalise(spark_df.toPandas(), digits)
    b, cb = normalise(duck_df, digits)
    assert ca == cb, f"columns differ: {ca} vs {cb}"
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first differing row:\n{x}\n{y}"
