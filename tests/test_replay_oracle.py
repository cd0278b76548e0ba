"""Live-stream replay against reference SQL, and its accounting law."""

import pytest

from tests.compare import assert_matches_sql, duck
from tickbars.plans import replay as P

CASES = [
    ("stream_live_replay", P.stream_live_replay, P.STREAM_LIVE_REPLAY_SQL),
    ("stream_late_trades", P.stream_late_trades, P.STREAM_LATE_TRADES_SQL),
    ("stream_late_counts", P.stream_late_counts, P.STREAM_LATE_COUNTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_job_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), duck(folder), sql, label=f"{name}@{which}")


def test_dropped_plus_kept_is_every_timed_tick(spark, sf01):
    ticks = P.live_ticks(spark, sf01)
    late = P.stream_late_trades(spark, sf01).count()
    kept = ticks.where("NOT late").count()
    assert late + kept == ticks.count()
