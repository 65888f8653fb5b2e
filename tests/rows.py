"""Order-free comparison of Spark results with DuckDB or hand-written rows."""

from collections import Counter
from decimal import Decimal


def _norm(value):
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, tuple):
        return tuple(_norm(v) for v in value)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, float):
        return round(value, 9)
    return value


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(con, sql, columns=None):
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    idx = [names.index(c) for c in (columns or names)]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in data)


def assert_same(left: Counter, right: Counter):
    if left != right:
        only_left = list((left - right).items())[:5]
        only_right = list((right - left).items())[:5]
        raise AssertionError(
            f"{sum(left.values())} vs {sum(right.values())} rows; only left: {only_left}; only right: {only_right}"
        )
