"""Result comparison for tests: Spark DataFrames against reference SQL in DuckDB."""

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

TABLES = [
    "topic_records",
    "feed_messages",
    "symbol_directory",
    "watchlist",
    "bar_history",
    "bar_corrections",
    "bar_requests",
]


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    con.sql(f"SET TimeZone='{os.environ.get("ORACLE_TZ", "UTC")}'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return _norm(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, digits: int = 15):
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str, digits: int = 15):
    return [tuple(_norm(x, digits) for x in r) for r in con.sql(sql).fetchall()]


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    if isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y):
        return all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def _coarse(v):
    if isinstance(v, float):
        return round(v, 4)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _sort_key(row):
    return repr(_coarse(row))


def assert_same_rows(actual: list, expected: list, label: str = "", rel: float = 1e-9):
    a, e = Counter(actual), Counter(expected)
    if a != e and len(actual) == len(expected):
        pairs = zip(sorted(actual, key=_sort_key), sorted(expected, key=_sort_key))
        if all(_close(x, y, rel) for x, y in pairs):
            return
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(
            f"{label}: {len(actual)} rows vs {len(expected)} expected\n"
            f"missing (expected, not produced): {missing}\nextra (produced, not expected): {extra}"
        )


def assert_matches_sql(df, con, sql: str, digits: int = 15, label: str = ""):
    assert_same_rows(rows_of_spark(df, digits), rows_of_sql(con, sql, digits), label)
