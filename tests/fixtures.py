"""Small hand-built inputs for golden tests.

All trades, symbols and company names below are made up for the tests.
"""

import datetime as dt
import os

from pyspark.sql import SparkSession

# 2024-03-15 10:30:00 UTC in epoch milliseconds.
T_MS = 1710498600000
T = dt.datetime(2024, 3, 15, 10, 30, 0)

# The listings that lookups have to get right.
DIRECTORY = [
    # Two share classes of one company.
    ("HALM.A", "Halm Group"),
    ("HALM.B", "Halm Group"),
    # Letters outside ASCII.
    ("ZDAR", "Žďárské sklárny"),
    # Listed twice: the first name by alphabet counts.
    ("KELP", "Kelp Foods plc"),
    ("KELP", "Kelp Foods"),
    # Never trades.
    ("IDLE", "Idle Mills"),
]

# Six frames on one topic partition, offsets 0 to 5 (made up for the test).
FRAMES = [
    '{"type":"ping"}',
    '{"type":"trade","data":[{"p":100.0,"s":"HALM.B","t":1710498600000,"v":10},{"p":104.0,"s":"HALM.B","t":1710498601500,"v":20},{"p":50.0,"s":"UNLI","t":1710498602000,"v":0}]}',
    '{"type":"trade","data":[{"p":102.0,"s":"HALM.B","t":1710498604999,"v":10},{"p":98.0,"s":"HALM.B","t":1710498603000,"v":60}]}',
    '{"type":"trade","data":[]}',
    '{"type":"trade","data":[{"p":103.0,"s":"HALM.B","t":1710498605000,"v":5},{"p":105.0,"s":"HALM.B","t":1710498605000,"v":15}]}',
    '{"type":"trade","data":[{"p":200.0,"s":"KELP","t":1710498616000,"v":1},{"p":200.0,"s":"KELP","t":1710498616000,"v":1}]}',
]

TOPIC_DDL = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"
)


def topic_rows(frames, partition=0, first_offset=0, first_time=None, step=dt.timedelta(seconds=1)):
    """Topic records carrying `frames` as UTF-8 values, one per offset."""
    start = first_time or T
    rows = []
    for i, text in enumerate(frames):
        value = None if text is None else (text if isinstance(text, bytes) else text.encode("utf-8"))
        rows.append((None, value, "trades", partition, first_offset + i, start + i * step, 0))
    return rows


def write_folder(spark: SparkSession, folder: str, topic=None, directory=None, **tables) -> str:
    """Write test tables as `<name>.parquet` into folder."""
    os.makedirs(folder, exist_ok=True)
    if topic is not None:
        spark.createDataFrame(topic, TOPIC_DDL).coalesce(1).write.mode("overwrite").parquet(f"{folder}/topic_records.parquet")
    if directory is not None:
        spark.createDataFrame(directory, "symbol STRING, company STRING").coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/symbol_directory.parquet"
        )
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
