"""The trade topic as a source and a sink.

Live deployments read and write a Kafka topic through Spark's Kafka connector
(which must be on the classpath). Records keep the connector's columns:
`key, value, topic, partition, offset, timestamp, timestampType`, so every
operator downstream works the same on a live topic, on a replayed batch and on
a stored copy of the topic.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions.frames import binary_to_text


def kafka_options(
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Reader options for the trade topic.

    Reads from the earliest retained offset and keeps running when retention
    has removed offsets it expected (`failOnDataLoss=false`). The rate cap
    bounds the first micro-batch, which otherwise takes the whole backlog.
    `min_partitions` splits large offset ranges over more tasks, so JSON
    parsing of a topic with few partitions still uses every core.
    """
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger is not None:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions is not None:
        options["minPartitions"] = str(min_partitions)
    return options


def read_topic_stream(spark: SparkSession, servers: str, topic: str, **options) -> DataFrame:
    """The topic as a streaming DataFrame of records."""
    return spark.readStream.format("kafka").options(**kafka_options(servers, topic, **options)).load()


def read_topic_batch(spark: SparkSession, servers: str, topic: str, **options) -> DataFrame:
    """Every retained record of the topic as a batch DataFrame (for backfills)."""
    opts = kafka_options(servers, topic, **options)
    opts.pop("maxOffsetsPerTrigger", None)
    opts["endingOffsets"] = "latest"
    return spark.read.format("kafka").options(**opts).load()


def records_as_text(records: DataFrame) -> DataFrame:
    """Records with key and value decoded from UTF-8 to text, nothing parsed."""
    return records.select(
        "partition",
        "offset",
        "timestamp",
        binary_to_text(F.col("key")).alias("key"),
        binary_to_text(F.col("value")).alias("value"),
    )


def envelope_record(value: Column) -> Column:
    """A keyless topic record carrying value bytes."""
    return F.struct(F.lit(None).cast("binary").alias("key"), value.alias("value"))


def write_topic_batch(envelopes: DataFrame, servers: str, topic: str) -> None:
    """Publish `value` bytes (one keyless record per row) to the topic."""
    (
        envelopes.select(F.lit(None).cast("binary").alias("key"), F.col("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
