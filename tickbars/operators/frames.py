"""Frame-level operators: classify, decode and unnest trade envelopes.

Every operator here is a narrow transformation (no shuffle): one JSON parse
per record, then projections and an explode. They run unchanged on batch and
streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions import frames as fx
from tickbars.functions.timecols import epoch_ms_to_time

# Helper column names added by parse_frames.
KEYS = "_frame_keys"
ENVELOPE = "_envelope"
TRADES = "trades"
STATUS = "status"
REASON = "reason"


def parse_frames(df: DataFrame, text: Column) -> DataFrame:
    """Add the parsed envelope, its trades, the frame status and the reject reason.

    `text` is the JSON text of each frame (a topic value decoded from UTF-8, or
    a vendor message). The JSON is parsed once; all derived columns read the
    parsed struct.
    """
    parsed = df.withColumn("_text", text).withColumn(ENVELOPE, fx.parse_envelope(F.col("_text")))
    parsed = parsed.withColumn(KEYS, fx.frame_keys(F.col("_text"), F.col(ENVELOPE)))
    with_trades = parsed.withColumn(
        TRADES, fx.envelope_trades(F.col("_text"), F.col(KEYS), F.col(ENVELOPE))
    )
    with_reason = with_trades.withColumn(REASON, fx.rejection_reason(F.col(KEYS), F.col(TRADES)))
    return with_reason.withColumn(STATUS, fx.frame_status(F.col(KEYS), F.col(REASON)))


def record_text(records: DataFrame) -> Column:
    """The JSON text of a topic record's value."""
    return records["value"].cast("string")


def parse_records(records: DataFrame) -> DataFrame:
    """Topic records with their parsed envelope and status columns."""
    return parse_frames(records, record_text(records))


def of_status(parsed: DataFrame, status: str) -> DataFrame:
    """The frames of a parsed DataFrame that have this status, with all their columns.

    A filter on the status alone makes the optimizer copy the parse into the
    pushed-down filter, many times over, as the status mentions it often. A
    filter on what a generator returns stays behind the parse.
    """
    passes = F.when(F.col(STATUS) == F.lit(status), F.array(F.lit(True)))
    return parsed.select("*", F.explode_outer(passes).alias("_passes")).where("_passes").drop("_passes")


def frame_status(records: DataFrame) -> DataFrame:
    """Label every topic record data, control or rejected, with a reason for rejects."""
    return parse_records(records).select("partition", "offset", STATUS, REASON)


def trade_count() -> Column:
    """Length of the trade array of a parsed frame; null when there is no array."""
    n = F.size(F.col(TRADES))
    return F.when(F.col(KEYS).isNotNull() & (n >= 0), n)


def envelope_decode(records: DataFrame, *carry: str) -> DataFrame:
    """Type tag, trade count and a malformed flag per topic record."""
    parsed = parse_records(records)
    return parsed.select(
        "partition",
        "offset",
        *carry,
        F.when(F.col(KEYS).isNotNull(), F.col(ENVELOPE).getField("type")).alias("type"),
        trade_count().alias("n_trades"),
        fx.is_malformed(F.col("_text"), F.col(KEYS), F.col(ENVELOPE)).alias("malformed"),
    )


def _elements(parsed: DataFrame, *carry: str, only: Column | None = None) -> DataFrame:
    """One row per element of the trade array, with its 0-based position.

    `posexplode_outer` plus a filter on the position keeps the parse single:
    a plain explode, or a filter on the frame status before the explode,
    makes the optimizer copy the parse into the pushed-down filter. Frames
    not selected by `only` get no array and so no rows.
    """
    trades = F.col(TRADES) if only is None else F.when(only, F.col(TRADES))
    exploded = parsed.select(*carry, F.posexplode_outer(trades).alias("position", "trade"))
    return exploded.where(F.col("position").isNotNull())


def trade_unnest(records: DataFrame) -> DataFrame:
    """One row per element of each record's trade array, null elements included."""
    elements = _elements(parse_records(records), "partition", "offset")
    t = F.col("trade")
    return elements.select(
        "partition",
        "offset",
        F.col("position").cast("int").alias("position"),
        t.getField("s").alias("s"),
        t.getField("p").alias("p"),
        t.getField("t").alias("t"),
        t.getField("v").alias("v"),
        t.getField("company").alias("company"),
        t.getField("c").alias("c"),
    )


def ticks_of(parsed: DataFrame, *carry: str) -> DataFrame:
    """Canonical ticks of the data frames of a parsed DataFrame.

    Keeps `carry` columns of the frame (such as partition, offset, broker
    timestamp or message id) beside each tick.
    """
    elements = _elements(parsed, *carry, only=F.col(STATUS) == F.lit(fx.DATA))
    t = F.col("trade")
    return elements.select(
        *carry,
        F.col("position").cast("int").alias("position"),
        t.getField("s").alias("symbol"),
        t.getField("company").alias("company"),
        epoch_ms_to_time(t.getField("t")).alias("event_time"),
        t.getField("p").alias("price"),
        t.getField("v").alias("volume"),
    )


def decode_ticks(records: DataFrame, *extra: str) -> DataFrame:
    """Ticks of every data frame of the topic, identified by (partition, offset, position).

    Arrival order is offset within a partition, then position. `extra` names
    further record columns to keep, such as the broker `timestamp`.
    """
    ticks = ticks_of(parse_records(records), "partition", "offset", *extra)
    return ticks.select(
        "partition", "offset", "position", "symbol", "company", "event_time", "price", "volume", *extra
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Topic records ingest cannot forward, with value text and reason (a quarantine)."""
    parsed = parse_records(records).where(F.col(STATUS) == F.lit(fx.REJECTED))
    return parsed.select(
        "partition",
        "offset",
        "timestamp",
        fx.binary_to_text(F.col("value")).alias("value"),
        REASON,
    )


def route_messages(messages: DataFrame) -> DataFrame:
    """Route vendor messages: data (has a `data` key), control (an object without) or invalid."""
    keys = fx.top_level_keys(F.col("message"))
    route = (
        F.when(keys.isNull(), F.lit("invalid"))
        .when(F.array_contains(keys, "data"), F.lit(fx.DATA))
        .otherwise(F.lit(fx.CONTROL))
    )
    return messages.select("msg_id", route.alias("route"))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Vendor messages with parsed envelope and status columns."""
    return parse_frames(messages, F.col("message"))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Vendor messages ingest cannot forward, unchanged, with the reason."""
    parsed = parse_messages(messages).where(F.col(STATUS) == F.lit(fx.REJECTED))
    return parsed.select("msg_id", "recv_time", "message", REASON)


def with_processing_time(df: DataFrame, name: str = "processing_time") -> DataFrame:
    """df with the time each micro-batch (or batch query) processed it, as an opt-in column."""
    return df.withColumn(name, F.current_timestamp())
