"""Bar table jobs: merges, corrections, backfills and replays against reference SQL."""

import datetime as dt
import shutil
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql, duck
from tickbars.plans import table as P

CASES = [
    ("bar_table_load", P.bar_table_load, P.BAR_TABLE_LOAD_SQL),
    ("trades_to_bars", P.trades_to_bars, P.TRADES_TO_BARS_SQL),
    ("bar_upsert_corrections", P.bar_upsert_corrections, P.BAR_UPSERT_CORRECTIONS_SQL),
    ("bar_table_maintenance", P.bar_table_maintenance, P.BAR_TABLE_MAINTENANCE_SQL),
    ("minute_bars_refresh", P.minute_bars_refresh, P.MINUTE_BARS_REFRESH_SQL),
    ("bars_backfill_by_day", P.bars_backfill_by_day, P.BARS_BACKFILL_BY_DAY_SQL),
    ("replay_from_time", P.replay_from_time, P.REPLAY_FROM_TIME_SQL),
    ("tick_landing_table", P.tick_landing_table, P.TICK_LANDING_TABLE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_job_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), duck(folder), sql, label=f"{name}@{which}")


def _bars(spark, *rows):
    """Bars (symbol, second, volume) of one minute."""
    start = dt.datetime(2029, 9, 25, 14, 30)
    full = [(s, "A Co", start + dt.timedelta(seconds=at), 1.0, 2.0, 2.0, 1.0, 1.5, 1.5, volume) for s, at, volume in rows]
    names = "open_price close_price high_price low_price avg_price vwap".split()
    return spark.createDataFrame(full, "symbol STRING, company STRING, trade_time TIMESTAMP, " + ", ".join(f"{n} DOUBLE" for n in names) + ", total_volume BIGINT")


def _volumes(table):
    return sorted((r.symbol, r.trade_time.second, r.total_volume) for r in table.bars().collect())


def test_backfill_starts_again_after_a_stop_while_landing(spark, odd, scratch, monkeypatch):
    path = f"{scratch}/backfill-landing"
    land = P.land_ticks

    def cut_off(spark, folder, root):
        land(spark, folder, root)
        raise InterruptedError

    monkeypatch.setattr(P, "land_ticks", cut_off)
    with pytest.raises(InterruptedError):
        P.bars_backfill_by_day(spark, odd, path=path)
    monkeypatch.setattr(P, "land_ticks", land)
    again = P.bars_backfill_by_day(spark, odd, path=path)
    assert_matches_sql(again, duck(odd), P.BARS_BACKFILL_BY_DAY_SQL, label="backfill after a stop")
