"""Row comparison between Spark results and plain Python or DuckDB rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import Row


def plain(value):
    """Turn Spark rows, DuckDB structs and lists into nested tuples of plain values."""
    if isinstance(value, Row):
        return tuple(plain(v) for v in value)
    if isinstance(value, dict):
        return tuple(plain(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(plain(v) for v in value)
    if isinstance(value, Decimal):
        return int(value) if value == int(value) else float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def spark_rows(df) -> list[tuple]:
    return [plain(r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [plain(r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], *, ordered: bool = False):
    if ordered:
        assert actual == expected
        return
    a, e = Counter(actual), Counter(expected)
    missing = list((e - a).elements())[:10]
    extra = list((a - e).elements())[:10]
    assert not missing and not extra, f"missing {missing}\nextra {extra}"
