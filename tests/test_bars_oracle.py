"""Bar jobs against their reference SQL on the test folders."""

import pytest

from tests.compare import assert_matches_sql, duck
from tickbars.plans import bars as B

CASES = [
    ("bars_5s", B.bars_5s, B.BARS_5S_SQL),
    ("bars_1m", B.bars_1m, B.BARS_1M_SQL),
    ("bars_1h", B.bars_1h, B.BARS_1H_SQL),
    ("bars_1d", B.bars_1d, B.BARS_1D_SQL),
    ("bars_arrival_order", B.bars_arrival_order, B.BARS_ARRIVAL_ORDER_SQL),
    ("bars_by_envelope_company", B.bars_by_envelope_company, B.BARS_BY_ENVELOPE_COMPANY_SQL),
    ("bars_reference_precision", B.bars_reference_precision, B.BARS_REFERENCE_PRECISION_SQL),
    ("bar_volume_int_check", B.bar_volume_int_check, B.BAR_VOLUME_INT_CHECK_SQL),
    ("watchlist_bars", B.watchlist_bars, B.WATCHLIST_BARS_SQL),
    ("bars_rollup_1m", B.bars_rollup_1m, B.BARS_ROLLUP_1M_SQL),
    ("last_bar_per_symbol", B.last_bar_per_symbol, B.LAST_BAR_PER_SYMBOL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_job_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), duck(folder), sql, label=f"{name}@{which}")
