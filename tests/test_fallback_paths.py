"""The paths taken beyond size bounds give the same rows as the broadcast paths."""

from tests.compare import assert_same_rows, rows_of_spark
from tickbars.operators import joins, symbols


def test_small_side_checks_the_count(spark):
    df = spark.range(10)
    plan_small = joins.small_side(df, 10)._jdf.queryExecution().logical().toString()
    plan_large = joins.small_side(df, 9)._jdf.queryExecution().logical().toString()
    assert "broadcast" in plan_small.lower()
    assert "broadcast" not in plan_large.lower()


def test_scan_spread_only_when_far_below_the_cores(spark, sf01):
    from tickbars.sources import tables

    cores = spark.sparkContext.defaultParallelism
    one_split = spark.read.parquet(f"{sf01}/topic_records.parquet")
    assert tables.spread(one_split, ("partition", "offset")).rdd.getNumPartitions() == cores
    many = spark.range(0, 1000, numPartitions=cores).withColumnRenamed("id", "offset")
    assert tables.spread(many, ("offset",)) is many


def test_enrichment_by_join_keeps_copies_and_empty_arrays(spark, monkeypatch):
    from tickbars.operators.frames import parse_records
    from tests.fixtures import topic_rows

    # Made-up frames: a frame and its identical copy, an empty array and a control frame.
    frames = ['{"data":[{"s":"AB","p":1,"t":1,"v":1},{"s":"ZZ","p":2,"t":2,"v":2}]}'] * 2 + ['{"data":[]}', '{"type":"ping"}']
    rows = topic_rows(frames)
    rows[1] = rows[0]
    records = spark.createDataFrame(rows, "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT")
    parsed = parse_records(records).select("partition", "offset", "trades")
    directory = spark.createDataFrame([("AB", "Ab Co")], "symbol STRING, company STRING")
    by_map = rows_of_spark(symbols.enrich_envelopes(parsed, directory))
    monkeypatch.setattr(symbols, "MAX_MAP_ROWS", 0)
    by_join = rows_of_spark(symbols.enrich_envelopes(parsed, directory))
    assert_same_rows(by_join, by_map, "copies")
    assert len(by_join) == 4


def test_enrichment_finds_every_listed_symbol(spark):
    directory = spark.range(3000).selectExpr("concat('S', id) AS symbol", "concat('Company ', id) AS company")
    trades = spark.range(0, 4000, 7).selectExpr("id", "array(named_struct('c', CAST(NULL AS array<string>), 'p', 1D, 's', concat('S', id), 't', 1L, 'v', 1L, 'company', 'old')) AS trades")
    got = {r.id: r.trades[0].company for r in symbols.enrich_envelopes(trades, directory).collect()}
    assert got == {i: f"Company {i}" if i < 3000 else "Unknown" for i in range(0, 4000, 7)}
    assert {r.trades[0].company for r in symbols.enrich_envelopes(trades, directory.limit(0)).collect()} == {"Unknown"}
