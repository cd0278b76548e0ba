"""Inputs that look almost right: trailing text, split tables, tiny prices, very long frames."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixtures import DIRECTORY, FRAMES, T_MS, topic_rows, write_folder
from tickbars.operators import bars as B
from tickbars.operators import frames
from tickbars.plans import bars as PB
from tickbars.plans import reports

# Deliberately broken copies of one valid frame.
NOT_ONE_OBJECT = ['{"data":[{"s":"A","p":1}]} junk', '{"data":[]}{"data":[]}', "{'data':[]}", '{"data":[]} ]', '{"data":[]},{"x":1}']


@pytest.mark.parametrize("status", ["data", "control", "rejected"])
def test_frames_of_a_status_are_those_a_filter_keeps(spark, status):
    # Made-up records: null, empty and broken texts, a missing type, and two records that come twice.
    texts = [None, "", '{"type":"ping"}', '{"type":"ping"}', '{"data":[]}', '{"data":null}', '{"data":[null]}', *NOT_ONE_OBJECT, *FRAMES, FRAMES[0]]
    records = spark.createDataFrame([(i % 3 or None, i // 2, None if t is None else t.encode()) for i, t in enumerate(texts)], "partition int, offset long, value binary")
    parsed = frames.parse_records(records)
    kept, filtered = frames.of_status(parsed, status), parsed.where(F.col("status") == status)
    assert kept.columns == parsed.columns
    rows = sorted(map(repr, kept.collect()))
    assert rows == sorted(map(repr, filtered.collect())) and rows
    assert frames.of_status(parsed.limit(0), status).count() == 0


@pytest.mark.parametrize("price,volume", [(0.00001234, 1), (1e-11, 5), (123456789.125, 3)])
def test_small_and_large_prices_keep_their_digits(spark, price, volume):
    at = dt.datetime(2024, 3, 15)
    ticks = spark.createDataFrame([("A", at, price, volume, 0, 0, 0)], "symbol string, event_time timestamp, price double, volume long, partition int, offset long, position int")
    (bar,) = B.aggregate_bars(ticks, keys=("symbol",)).collect()
    assert bar.avg_price == pytest.approx(price, rel=1e-12) and bar.vwap == pytest.approx(price, rel=1e-12)


def test_a_frame_of_50000_trades_makes_its_bar(spark):
    ticks = spark.range(50_000).select(
        F.lit("A").alias("symbol"), F.timestamp_millis(F.lit(T_MS)).alias("event_time"), F.col("id").cast("double").alias("price"),
        F.lit(1).cast("long").alias("volume"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), F.col("id").cast("int").alias("position"),
    )
    (bar,) = B.aggregate_bars(ticks, keys=("symbol",)).collect()
    assert (bar.open_price, bar.close_price, bar.total_volume) == (0.0, 49_999.0, 50_000)


def test_gaps_tell_quiet_symbols_from_a_silent_feed(spark, tmp_path):
    trade = lambda s, sec: '{"data":[{"p":1,"v":1,"s":"%s","t":%d}]}' % (s, T_MS + sec * 1000)
    frames = [trade("A", 0), trade("A", 30), trade("B", 6), trade("B", 7), trade("B", 11), '{"type":"ping"}']
    folder = write_folder(spark, str(tmp_path), topic_rows(frames) + topic_rows(['{"type":"ping"}'], partition=1), DIRECTORY)
    start = dt.datetime(2024, 3, 15, 10, 30)
    at = lambda sec: start + dt.timedelta(seconds=sec)
    assert [tuple(r) for r in reports.bars_gap_report(spark, folder).collect()] == [("A", at(5), at(30), 5, 3)]
    lag = {r.partition: tuple(r)[1:] for r in reports.topic_partition_lag(spark, folder).collect()}
    assert lag == {0: (at(5), at(30), 25_000, 0), 1: (at(0), None, None, None)}
