"""Helpers to compare Spark results with expected rows."""

from __future__ import annotations

import datetime
import math


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=_sort_key)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = sorted((tuple(normalise(v) for v in r) for r in rel.fetchall()), key=_sort_key)
    return cols, rows


def assert_same(df, con, sql: str) -> None:
    cols, expected = sql_rows(con, sql)
    assert df.columns == cols
    got = rows_of(df)
    if got != expected:
        only_got = [r for r in got if r not in expected][:5]
        only_exp = [r for r in expected if r not in got][:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; only in Spark {only_got}; only expected {only_exp}")
