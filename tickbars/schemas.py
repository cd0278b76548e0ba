"""Schemas of the feed, the topic, ticks and bars.

All of them are explicit: nothing is inferred from data.
"""

from pyspark.sql import types as T

# One trade inside an envelope, as sent on the wire: condition codes, price,
# symbol, epoch milliseconds, volume and the company added at ingest.
TRADE = T.StructType(
    [
        T.StructField("c", T.ArrayType(T.StringType()), True),
        T.StructField("p", T.DoubleType(), True),
        T.StructField("s", T.StringType(), True),
        T.StructField("t", T.LongType(), True),
        T.StructField("v", T.LongType(), True),
        T.StructField("company", T.StringType(), True),
    ]
)

TRADES = T.ArrayType(TRADE, True)

# The trade envelope: a type tag and an array of trades.
ENVELOPE = T.StructType(
    [
        T.StructField("type", T.StringType(), True),
        T.StructField("data", TRADES, True),
    ]
)

# Name of the field that receives the text of a record that failed to parse
# (fully or partly) under ENVELOPE.
CORRUPT_FIELD = "_corrupt_record"

ENVELOPE_WITH_CORRUPT = T.StructType(
    ENVELOPE.fields + [T.StructField(CORRUPT_FIELD, T.StringType(), True)]
)

# Records of the trade topic, as a topic source delivers them.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Vendor messages as the feed client received them.
FEED_MESSAGE = T.StructType(
    [
        T.StructField("msg_id", T.LongType(), True),
        T.StructField("conn_id", T.IntegerType(), True),
        T.StructField("recv_time", T.TimestampType(), True),
        T.StructField("message", T.StringType(), True),
    ]
)

SYMBOL_DIRECTORY = T.StructType(
    [
        T.StructField("symbol", T.StringType(), True),
        T.StructField("company", T.StringType(), True),
    ]
)

WATCHLIST = T.StructType(
    [
        T.StructField("symbol", T.StringType(), True),
        T.StructField("subscribed_at", T.TimestampType(), True),
    ]
)

# A canonical tick, identified by the record that carried it and its position
# in that record's trade array.
TICK = T.StructType(
    [
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("position", T.IntegerType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("company", T.StringType(), True),
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("volume", T.LongType(), True),
    ]
)

TICK_COLUMNS = [f.name for f in TICK.fields]

# A bar: one row per symbol and window, labelled by the window start.
BAR = T.StructType(
    [
        T.StructField("symbol", T.StringType(), True),
        T.StructField("company", T.StringType(), True),
        T.StructField("trade_time", T.TimestampType(), True),
        T.StructField("open_price", T.DoubleType(), True),
        T.StructField("close_price", T.DoubleType(), True),
        T.StructField("high_price", T.DoubleType(), True),
        T.StructField("low_price", T.DoubleType(), True),
        T.StructField("avg_price", T.DoubleType(), True),
        T.StructField("total_volume", T.LongType(), True),
        T.StructField("vwap", T.DoubleType(), True),
    ]
)

BAR_COLUMNS = [f.name for f in BAR.fields]
BAR_KEY = ["symbol", "trade_time"]

BAR_CORRECTION = T.StructType([T.StructField("batch_id", T.LongType(), True)] + BAR.fields)

BAR_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("route", T.StringType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("limit_arg", T.StringType(), True),
        T.StructField("start_date", T.StringType(), True),
        T.StructField("end_date", T.StringType(), True),
    ]
)

# The stored bar table adds the UTC date of the bar start as partition column.
BAR_TABLE_DDL = (
    "symbol STRING, company STRING, trade_time TIMESTAMP, open_price DOUBLE, "
    "close_price DOUBLE, high_price DOUBLE, low_price DOUBLE, avg_price DOUBLE, "
    "total_volume BIGINT, vwap DOUBLE, trade_date DATE"
)

TABLE_SCHEMAS = {
    "topic_records": TOPIC_RECORD,
    "feed_messages": FEED_MESSAGE,
    "symbol_directory": SYMBOL_DIRECTORY,
    "watchlist": WATCHLIST,
    "bar_history": BAR,
    "bar_corrections": BAR_CORRECTION,
    "bar_requests": BAR_REQUEST,
}
