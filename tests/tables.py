"""Helpers to compare query results regardless of row order."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import pandas as pd


def _norm(v, digits: int | None):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            # A bigint column with NULLs arrives as floats from Spark.
            return int(v)
        return round(v, digits) if digits is not None else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, date) and not isinstance(v, datetime):
        v = datetime(v.year, v.month, v.day)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(frame: pd.DataFrame, digits: int | None = None) -> list[tuple]:
    out = []
    for rec in frame.itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=repr)


def spark_rows(df, digits: int | None = None) -> list[tuple]:
    return rows_of(df.toPandas(), digits)


def duck_rows(con, sql: str, digits: int | None = None) -> list[tuple]:
    return rows_of(con.sql(sql).df(), digits)
