"""Physical plan checks: one shuffle per bar job, one JSON parse, broadcast lookups, pruning."""

import contextlib
import io
import re

from tickbars.plans import bars as PB
from tickbars.plans import lookups as PL


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_bars_use_hash_aggregation_and_a_broadcast_lookup(spark, sf01):
    plan = _plan(PB.bars_5s(spark, sf01))
    assert "HashAggregate" in plan
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_bars_shuffle_once_on_the_bar_key(spark, sf01):
    plan = _plan(PB.bars_5s(spark, sf01))
    exchanges = re.findall(r"Arguments: hashpartitioning\(([^)]*)", plan)
    # The ticks shuffle once, on the bar key. Other exchanges are the scan
    # spread (by record key, only for a scan of fewer splits than cores) and
    # the small directory made unique by symbol before its broadcast.
    on_bar_key = [e for e in exchanges if "window" in e]
    assert len(on_bar_key) == 1 and "symbol" in on_bar_key[0]
    others = [e for e in exchanges if "window" not in e]
    assert all(e.startswith("partition#") or re.fullmatch(r"symbol#\d+, \d+", e) for e in others)


def test_single_lookup_pushes_the_symbol_filter_to_the_scan(spark, sf01):
    plan = _plan(PL.latest_bars(spark, sf01, "VLMX", 10))
    assert "EqualTo(symbol,VLMX)" in plan
    assert "TakeOrderedAndProject" in plan


def test_range_lookup_pushes_time_bounds(spark, sf01):
    plan = _plan(PL.bars_between(spark, sf01))
    assert "GreaterThanOrEqual(trade_time" in plan and "LessThanOrEqual(trade_time" in plan
