"""Source and sink options that need a broker to run: checked for their settings."""

from tickbars.sources.topic import kafka_options


def test_topic_reader_starts_at_the_earliest_offset_and_tolerates_lost_offsets():
    opts = kafka_options("broker:9092", "trades")
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "trades",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }


def test_rate_cap_and_split_options():
    opts = kafka_options("b:9092", "t", max_offsets_per_trigger=5000, min_partitions=64)
    assert opts["maxOffsetsPerTrigger"] == "5000" and opts["minPartitions"] == "64"
