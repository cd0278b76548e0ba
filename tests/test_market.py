"""Market jobs against reference SQL, plain loops and their error bounds."""

import datetime as dt
import math
import random

import pytest

from tests.compare import assert_matches_sql, duck
from tickbars.operators import market as M
from tickbars.plans import market as P

CASES = [
    ("watchlist_return_correlation", P.watchlist_return_correlation, P.WATCHLIST_RETURN_CORRELATION_SQL),
    ("daily_price_change", P.daily_price_change, P.DAILY_PRICE_CHANGE_SQL),
    ("intraday_running_vwap", P.intraday_running_vwap, P.INTRADAY_RUNNING_VWAP_SQL),
    ("price_at_request", P.price_at_request, P.PRICE_AT_REQUEST_SQL),
]
START = dt.datetime(2029, 10, 1)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_job_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), duck(folder), sql, label=f"{name}@{which}")


def test_correlations_equal_two_loops(spark):
    rng = random.Random(4)
    closes = {s: {h: round(rng.uniform(90, 110), 2) for h in range(40) if rng.random() < 0.8} for s in "ABCDE"}
    closes["F"] = {h: 5.0 for h in range(40)}  # never moves
    closes["G"] = {0: 1.0, 1: 0.0, 2: 3.0, 3: None, 4: 2.0, 5: 4.0}
    rows = [(s, START + dt.timedelta(hours=h), c) for s, hours in closes.items() for h, c in hours.items()]
    bars = spark.createDataFrame(rows, "symbol STRING, trade_time TIMESTAMP, close_price DOUBLE")
    got = {(r.symbol_a, r.symbol_b): (r.hours, r.correlation) for r in M.return_correlations(M.hourly_returns(bars), 2).collect()}

    changes = {s: {h: c / p - 1 for h, c in hours.items() if c is not None and (p := hours.get(h - 1))} for s, hours in closes.items()}
    expected = {}
    for a in changes:
        for b in changes:
            common = sorted(changes[a].keys() & changes[b].keys())
            if a < b and len(common) >= 2:
                x, y = [changes[a][h] for h in common], [changes[b][h] for h in common]
                x, y = [v - sum(x) / len(x) for v in x], [v - sum(y) / len(y) for v in y]
                spread = math.sqrt(sum(v * v for v in x) * sum(v * v for v in y))
                expected[a, b] = (len(common), sum(v * w for v, w in zip(x, y)) / spread if "F" not in (a, b) else None)
    assert got.keys() == expected.keys()
    for pair, (hours, correlation) in expected.items():
        assert got[pair] == (hours, None if correlation is None else pytest.approx(correlation, abs=1e-9))


@pytest.mark.parametrize("slot", ["5 seconds", "1 hour"])
def test_last_prices_across_slots_and_ties(spark, slot):
    at = lambda s: START + dt.timedelta(seconds=s)
    ticks = [("A", at(0), 1.0, 0, 0, 0), ("A", at(7), 2.0, 0, 3, 1), ("A", at(7), 3.0, 0, 3, 2), ("A", at(7), 4.0, 0, 2, 9), ("B", at(50), 9.0, 1, 0, 0)]
    requests = [(1, "A", at(-1)), (2, "A", at(0)), (3, "A", at(6)), (4, "A", at(7)), (5, "A", at(3000)), (6, None, at(9)), (7, "a", at(9)), (8, "B", at(51)), (9, "B", at(51))]
    frame = spark.createDataFrame(ticks, "symbol STRING, event_time TIMESTAMP, price DOUBLE, partition INT, offset LONG, position INT")
    asked = spark.createDataFrame(requests, "request_id LONG, symbol STRING, received_at TIMESTAMP")
    got = {r.request_id: (r.price, r.age_ms) for r in M.price_at(asked, M.priced_ticks(frame, asked), slot).collect()}
    none = (None, None)
    assert got == {1: none, 2: (1.0, 0), 3: (1.0, 6000), 4: (3.0, 0), 5: (3.0, 2993000), 6: none, 7: none, 8: (9.0, 1000), 9: (9.0, 1000)}


def _within(prices, value, q, error=0.01):
    n = len(prices)
    return sum(p < value for p in prices) <= (q + error) * n and sum(p <= value for p in prices) >= (q - error) * n and min(prices) <= value <= max(prices)


def test_percentiles_of_many_merged_hours(spark):
    ticks = spark.range(600_000).selectExpr("'A' AS symbol", "timestamp_seconds(1885507200 + id % 600000) AS event_time", "double(pmod(id * 7919, 600011)) AS price")
    (row,) = M.weekly_distribution(M.price_summaries(ticks)).where("week = DATE'2029-10-01'").collect()
    prices = sorted(r.price for r in ticks.where("event_time < timestamp_seconds(1885507200 + 604800)").select("price").collect())
    assert row.ticks == len(prices) and all(_within(prices, row[name], q, 0.005) for name, q in M.PERCENTILES.items())
