"""Order-insensitive comparison of Spark and DuckDB results."""

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v, digits):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, np.floating)):
        return round(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return v.tz_convert("UTC").isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day, tzinfo=dt.timezone.utc).isoformat()
    return v


def rows(df: pd.DataFrame, digits: int = 9) -> list:
    out = [tuple(_norm(v, digits) for v in rec) for rec in df.itertuples(index=False, name=None)]
    return sorted(out, key=repr)


def assert_same(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, digits: int = 9) -> None:
    assert list(spark_pdf.columns) == list(duck_pdf.columns)
    a, b = rows(spark_pdf, digits), rows(duck_pdf, digits)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
