"""Lookups and keyed upserts on hand-made bars (symbols and prices made up for the test)."""

import datetime as dt

import pytest

from tickbars.operators import lookups as L

BAR_DDL = (
    "symbol STRING, company STRING, trade_time TIMESTAMP, open_price DOUBLE, close_price DOUBLE, high_price DOUBLE, "
    "low_price DOUBLE, avg_price DOUBLE, total_volume BIGINT, vwap DOUBLE"
)

TIMES = {
    "a": dt.datetime(2024, 2, 29, 23, 59, 55),
    "b": dt.datetime(2024, 3, 1, 0, 0, 0),
    "c": dt.datetime(2024, 3, 15, 0, 0, 0),
    "d": dt.datetime(2024, 3, 15, 10, 30, 0),
    "e": dt.datetime(2024, 3, 16, 0, 0, 0),
}


def _bar(symbol, t, price=1.0, volume=10):
    return (symbol, "Co " + symbol, t, price, price, price, price, price, volume, price)


@pytest.fixture()
def bars(spark):
    rows = [_bar("HALM.A", t) for t in TIMES.values()] + [_bar("KELP", TIMES["d"])]
    return spark.createDataFrame(rows, BAR_DDL)


def _names(df):
    back = {v: k for k, v in TIMES.items()}
    return [back[r.trade_time] for r in df.collect()]


def test_latest_default_and_limit(bars):
    assert _names(L.latest_bars(bars, "HALM.A")) == ["e", "d", "c", "b", "a"]
    assert _names(L.latest_bars(bars, "HALM.A", 2)) == ["e", "d"]
    for symbol, limit in (("HALM.A", 0), ("halm.a", 10), ("x' OR '1'='1", 10)):
        assert L.latest_bars(bars, symbol, limit).count() == 0


def test_between_midnights(bars):
    assert _names(L.bars_between(bars, "HALM.A", "2024-03-01", "2024-03-15")) == ["c", "b"]
    assert _names(L.bars_between(bars, "HALM.A", "2024-03-01", "2024-03-15", whole_end_day=True)) == ["d", "c", "b"]
    assert L.bars_between(bars, "HALM.A", "2024-03-16", "2024-03-01").count() == 0


@pytest.mark.parametrize(
    "call",
    [
        lambda b: L.latest_bars(b, ""),
        lambda b: L.latest_bars(b, "HALM.A", -1),
        lambda b: L.bars_between(b, "HALM.A", None, "2024-03-15"),
        lambda b: L.bars_between(b, "HALM.A", "2024-3-1", "2024-03-15"),
        lambda b: L.bars_between(b, "HALM.A", "2024-03-01", "2024-02-30"),
    ],
)
def test_bad_arguments_raise(bars, call):
    with pytest.raises(ValueError):
        call(bars)


def _files(root):
    import os

    return {os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs if f.endswith(".parquet")}


REQUEST_DDL = (
    "request_id BIGINT, received_at TIMESTAMP, route STRING, symbol STRING, limit_arg STRING, "
    "start_date STRING, end_date STRING"
)


def test_batch_lookups_on_edge_requests(spark, bars):
    now = dt.datetime(2024, 3, 20)
    requests = spark.createDataFrame(
        [
            (1, now, "by_date", "HALM.A", None, "2024-03-15", "2024-03-15"),
            (2, now, "by_date", "HALM.A", None, "2024-03-16", "2024-03-15"),
            (3, now, "by_date", "HALM.A", None, "2024-03-01", "2024-03-15"),
            (4, now, "by_symbol", "HALM.A", "0", None, None),
            (5, now, "by_symbol", "HALM.A", "99", None, None),
            (6, now, "by_symbol", "HALM.A", None, None, None),
            (7, now, "by_symbol", "halm.a", "3", None, None),
            (8, now, "by_symbol", "KELP", "2", None, None),
        ],
        REQUEST_DDL,
    )
    back = {v: k for k, v in TIMES.items()}
    ranges = {}
    for r in L.batch_bars_between(requests, bars).collect():
        ranges.setdefault(r.request_id, set()).add(back[r.trade_time])
    assert ranges == {1: {"c"}, 3: {"b", "c"}}
    latest = {}
    for r in L.batch_latest_bars(requests, bars).collect():
        latest.setdefault(r.request_id, []).append((r.rank, back[r.trade_time]))
    assert sorted(latest[5]) == [(1, "e"), (2, "d"), (3, "c"), (4, "b"), (5, "a")]
    assert sorted(latest[6]) == sorted(latest[5])
    assert sorted(latest[8]) == [(1, "d")]
    assert 4 not in latest and 7 not in latest
