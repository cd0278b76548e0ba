"""Lookup jobs against their reference SQL, plus argument checks and JSON export."""

import datetime as dt
import json

import pytest

from tests.compare import assert_matches_sql, duck
from tickbars.plans import lookups as P

CASES = [
    ("latest_bars", P.latest_bars, P.LATEST_BARS_SQL),
    ("bars_between", P.bars_between, P.BARS_BETWEEN_SQL),
    ("bars_between_whole_day", P.bars_between_whole_day, P.BARS_BETWEEN_WHOLE_DAY_SQL),
    ("request_validation", P.request_validation, P.REQUEST_VALIDATION_SQL),
    ("batch_latest_bars", P.batch_latest_bars, P.BATCH_LATEST_BARS_SQL),
    ("batch_bars_between", P.batch_bars_between, P.BATCH_BARS_BETWEEN_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_job_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), duck(folder), sql, label=f"{name}@{which}")


def test_latest_bars_is_sorted_newest_first(spark, sf01):
    rows = P.latest_bars(spark, sf01, "VLMX", 5).collect()
    times = [r.trade_time for r in rows]
    assert times == sorted(times, reverse=True) and len(rows) <= 5


@pytest.mark.parametrize(
    "kwargs",
    [dict(symbol=""), dict(symbol=None), dict(limit=-1), dict(limit="3")],
)
def test_latest_bars_rejects_bad_arguments(spark, sf01, kwargs):
    with pytest.raises(ValueError):
        P.latest_bars(spark, sf01, **kwargs)


@pytest.mark.parametrize("symbol", ["vlmx", "X' OR '1'='1", "%", " VLMX"])
def test_latest_bars_never_matches_patterns(spark, sf01, symbol):
    assert P.latest_bars(spark, sf01, symbol).count() == 0


def test_limit_zero_is_empty(spark, sf01):
    assert P.latest_bars(spark, sf01, "VLMX", 0).count() == 0


@pytest.mark.parametrize(
    "start,end", [("2029-9-25", "2029-09-27"), ("2029-09-31", "2029-10-01"), ("", "2029-09-27"), (None, "2029-09-27"), ("2029-09-25", "25/09/2029")]
)
def test_bars_between_rejects_bad_dates(spark, sf01, start, end):
    with pytest.raises(ValueError):
        P.bars_between(spark, sf01, "VLMX", start, end)


def test_start_after_end_is_empty(spark, sf01):
    assert P.bars_between(spark, sf01, "VLMX", "2029-09-27", "2029-09-25").count() == 0


def test_json_export_round_trips(spark, sf01, scratch):
    out = f"{scratch}/json-export"
    df = P.bars_json_export(spark, sf01, out=out)
    stored = {(r.symbol, r.trade_time): r for r in spark.read.parquet(f"{sf01}/bar_history.parquet").where("symbol = 'VLMX'").collect()}
    rows = df.collect()
    assert len(rows) == len(stored)
    for r in rows:
        obj = json.loads(r.json)
        assert set(obj) == set(stored[(r.symbol, r.trade_time)].asDict())
        assert obj["trade_time"].endswith("Z")
        back = dt.datetime.strptime(obj["trade_time"], "%Y-%m-%dT%H:%M:%SZ")
        assert back == r.trade_time
        want = stored[(r.symbol, r.trade_time)].asDict()
        for k, v in obj.items():
            if k != "trade_time":
                assert v == want[k], k
    written = spark.read.text(out).count()
    assert written == len(rows)
