"""Golden tests on small hand-computed inputs: frames, bars, nulls and irregular frames."""

import datetime as dt

import pytest

from tests.fixtures import DIRECTORY, FRAMES, T, topic_rows, write_folder
from tickbars.operators import bars as B
from tickbars.operators import frames as fr
from tickbars.plans import bars as PB


@pytest.fixture(scope="module")
def frames_folder(spark, tmp_path_factory):
    return write_folder(spark, str(tmp_path_factory.mktemp("frames")), topic=topic_rows(FRAMES), directory=DIRECTORY)


def _bars(df):
    return {
        (r.symbol, r.trade_time.strftime("%H:%M:%S")): (
            r.company, r.open_price, r.close_price, r.high_price, r.low_price, r.avg_price, r.total_volume, r.vwap
        )
        for r in df.collect()
    }


def test_five_second_bars(spark, frames_folder):
    got = _bars(PB.bars_5s(spark, frames_folder))
    assert got == {
        ("HALM.B", "10:30:00"): ("Halm Group", 100.0, 102.0, 104.0, 98.0, 101.0, 100, 99.8),
        ("HALM.B", "10:30:05"): ("Halm Group", 103.0, 105.0, 105.0, 103.0, 104.0, 20, 104.5),
        ("KELP", "10:30:15"): ("Kelp Foods", 200.0, 200.0, 200.0, 200.0, 200.0, 2, 200.0),
        ("UNLI", "10:30:00"): ("Unknown", 50.0, 50.0, 50.0, 50.0, 50.0, 0, None),
    }


def test_arrival_order_closes_on_the_last_arrival(spark, frames_folder):
    got = _bars(PB.bars_arrival_order(spark, frames_folder))
    assert got[("HALM.B", "10:30:00")][2] == 98.0
    assert got[("HALM.B", "10:30:00")][1] == 100.0


@pytest.mark.parametrize(
    "trades,expected",
    [
        ([(None, 10), (10.0, 10)], (None, 10.0, 10.0, 10.0, 10.0, 20, 5.0)),
        ([(10.0, None), (20.0, 5)], (10.0, 20.0, 20.0, 10.0, 15.0, 5, 20.0)),
        ([(10.0, None)], (10.0, 10.0, 10.0, 10.0, 10.0, None, None)),
        ([(10.0, 5), (20.0, -5)], (10.0, 20.0, 20.0, 10.0, 15.0, 0, None)),
        ([(1.0, 2000000000), (1.0, 2000000000)], (1.0, 1.0, 1.0, 1.0, 1.0, 4000000000, 1.0)),
    ],
)
def test_null_and_overflow_measures(spark, trades, expected):
    rows = [(0, 0, i, "ZZ", "Zed Co", T + dt.timedelta(milliseconds=i), p, v) for i, (p, v) in enumerate(trades)]
    ticks = spark.createDataFrame(
        rows, "partition INT, offset BIGINT, position INT, symbol STRING, company STRING, event_time TIMESTAMP, price DOUBLE, volume BIGINT"
    )
    (r,) = B.aggregate_bars(ticks).collect()
    assert (r.open_price, r.close_price, r.high_price, r.low_price, r.avg_price, r.total_volume, r.vwap) == expected


def test_null_time_makes_no_bar(spark):
    ticks = spark.createDataFrame(
        [(0, 0, 0, "ZZ", "Zed Co", None, 1.0, 1)],
        "partition INT, offset BIGINT, position INT, symbol STRING, company STRING, event_time TIMESTAMP, price DOUBLE, volume BIGINT",
    )
    assert B.aggregate_bars(ticks).count() == 0


# Irregular frames, made up for the test: statuses as the frame rules define them.
IRREGULAR = [
    ('{"type":"ping"}', "control", None, None),
    ('{"type":"trade","data":[]}', "data", None, 0),
    ('{"type":"trade","data":null}', "rejected", "bad_data", None),
    ('{"type":"trade","data":[', "rejected", "bad_json", None),
    ('{"data":{"s":"A"}}', "rejected", "bad_data", None),
    ('{"data":[null]}', "rejected", "bad_trade", 1),
    ('{"data":[{"s":"A","p":"abc","t":1,"v":1}]}', "data", None, 1),
    ('{"data":[{"s":"A","p":1,"t":1,"v":0.5},{"s":"B","p":2,"t":2,"v":3}]}', "data", None, 2),
    ('{"data":[5,{"s":"B","p":2,"t":2,"v":3}]}', "rejected", "bad_trade", 2),
    ('{"data":[{"p":2,"t":2,"v":3}]}', "rejected", "bad_trade", 1),
    ('{"data":[{"s":null,"p":2}]}', "rejected", "bad_trade", 1),
    ("[1,2]", "rejected", "bad_json", None),
    ("", "rejected", "bad_json", None),
    (None, "rejected", "bad_json", None),
    (b"\xff\xfe\x00junk", "rejected", "bad_json", None),
    ('{"Data":[]}', "control", None, None),
]


@pytest.fixture(scope="module")
def irregular(spark):
    return spark.createDataFrame(topic_rows([f for f, *_ in IRREGULAR]), "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT")


def test_irregular_frame_status(irregular):
    got = {r.offset: (r.status, r.reason) for r in fr.frame_status(irregular).collect()}
    assert got == {i: (s, why) for i, (_, s, why, _) in enumerate(IRREGULAR)}


def test_irregular_trade_counts(irregular):
    got = {r.offset: r.n_trades for r in fr.envelope_decode(irregular).collect()}
    assert got == {i: n for i, (*_, n) in enumerate(IRREGULAR)}


def test_mistyped_text_fields_are_malformed(spark):
    # Irregular frames, made up for the test.
    frames = {
        '{"type":5,"data":[]}': True, '{"data":[{"s":7}]}': True, '{"data":[{"s":"A"},{"s":{"a":1}}]}': True, '{"data":[{"s":"A","company":true}]}': True,
        '{"data":[{"s":"A","c":["1",2]}]}': True, '{"data":[{"s":"A","c":["1",null],"company":null}]}': False, '{"data":[{"s":"A","c":[]}]}': False,
        '{"type":"trade","data":[{"s":"A","x":{"s":7}}]}': False, '{"type" : "\\"s\\":7", "data" : []}': False, '{"type":null,"data":[{"s":"7","c":null}]}': False,
    }
    records = spark.createDataFrame(topic_rows(list(frames)), "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT")
    assert [r.malformed for r in fr.envelope_decode(records).orderBy("offset").collect()] == list(frames.values())


def test_mistyped_fields_are_null_and_trades_kept(irregular):
    ticks = fr.decode_ticks(irregular).orderBy("offset", "position").collect()
    by_key = {(t.offset, t.position): t for t in ticks}
    assert by_key[(6, 0)].price is None and by_key[(6, 0)].volume == 1
    assert by_key[(7, 0)].volume is None and by_key[(7, 1)].volume == 3


def test_out_of_range_epochs_are_null(spark):
    frames = ['{"data":[{"s":"A","p":1,"t":9000000000000000000,"v":1},{"s":"A","p":1,"t":1710498600,"v":1}]}']
    records = spark.createDataFrame(topic_rows(frames), "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT")
    a, b = fr.decode_ticks(records).orderBy("position").collect()
    assert a.event_time is None
    assert b.event_time == dt.datetime(1970, 1, 20, 19, 8, 18, 600000)


def test_unicode_escapes_equal_raw_text(spark):
    frames = ['{"data":[{"s":"A","company":"Caf\\u00e9"}]}', '{"data":[{"s":"A","company":"Café"}]}']
    records = spark.createDataFrame(topic_rows(frames), "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT")
    names = {r.company for r in fr.decode_ticks(records).collect()}
    assert names == {"Café"}
