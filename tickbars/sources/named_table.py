"""A bar table that is read by name and never shows a date without its rows.

Every replaced date is written in full to a folder of its own, and then the
catalog's entry for the date is pointed at that folder. A reader by name finds
a date's old folder or its new one, both complete, and a query that began
before the switch goes on with the old one. A job that stops on the way leaves
dates that were not yet switched as they were; running it again finishes it.
"""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars import schemas
from tickbars.session import micros_timestamps
from tickbars.sources.bar_table import BarTable, TABLE_SCHEMA

#: Size that files are combined to.
FILE_BYTES = 128 * 1024 * 1024


class NamedBarTable(BarTable):
    """The bar table called `name`, kept under `path`; one writer at a time.

    Loads, merges and corrections work as on any bar table, and so does the
    bar stream's merge. Folders of replaced dates stay until `remove_replaced`.
    """

    def __init__(self, spark: SparkSession, path: str, name: str):
        super().__init__(spark, path)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schemas.BAR_TABLE_DDL}) "
            f"USING parquet PARTITIONED BY (trade_date) LOCATION '{self.path}'"
        )
        self.name = name
        self._current: dict[dt.date, str] = {}  # folders that this object wrote and the catalog points at
        self._replaced: list[str] = []

    def exists(self) -> bool:
        return True

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def recover(self) -> None:
        """Nothing to complete: a date is either switched or as it was."""

    def files(self) -> DataFrame:
        """(trade_date, files, bytes) of every date."""
        each = self.read().select("trade_date", "_metadata.file_path", "_metadata.file_size").distinct()
        return each.groupBy("trade_date").agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes"))

    def compact(self, file_bytes: int = FILE_BYTES) -> list[dt.date]:
        """Combine the files of dates that have more than their size calls for; returns these dates.

        Rows stay as they are, sorted by symbol, then newest first, within each file.
        """
        needed = F.greatest(F.ceil(F.col("bytes") / file_bytes), F.lit(1)).alias("parts")
        dates = self.files().select("trade_date", "files", needed).where("files > parts").collect()  # a row per date
        if not dates:
            return []
        parts = F.create_map(*[F.lit(x) for r in dates for x in (r.trade_date, r.parts)])[F.col("trade_date")]
        rows = self.read().where(F.col("trade_date").isin([r.trade_date for r in dates]))
        rows = rows.withColumn("part", F.pmod(F.xxhash64("symbol"), parts)).repartition(sum(r.parts for r in dates), "trade_date", "part")
        self._publish(rows.drop("part").sortWithinPartitions("trade_date", "symbol", F.desc("trade_time")))
        return sorted(r.trade_date for r in dates)

    def remove_replaced(self) -> None:
        """Delete the folders that this object wrote and has replaced since; queries begun before then must have ended."""
        path, files = self._files()
        while self._replaced:
            files.delete(path(self._replaced.pop()), True)

    def _replace(self, rows: DataFrame) -> None:
        self._write(rows, "dynamic")

    def _write(self, rows: DataFrame, how: str) -> None:
        rows = rows.select(*schemas.BAR_COLUMNS, "trade_date").repartition("trade_date", "symbol").sortWithinPartitions(
            "trade_date", "symbol", F.desc("trade_time")
        )
        if how == "append":
            with micros_timestamps(rows.sparkSession):
                rows.write.insertInto(self.name)
        else:
            self._publish(rows)

    def _publish(self, rows: DataFrame) -> None:
        """Write the complete dates in `rows` to new folders and switch the catalog to them, date by date."""
        made = f"{self.path}/versions/{uuid.uuid4().hex}"
        with micros_timestamps(rows.sparkSession):
            rows.write.partitionBy("trade_date").parquet(made)
        written = self.spark.read.schema(TABLE_SCHEMA).parquet(made).select("trade_date").distinct()
        for date in sorted(r.trade_date for r in written.collect()):
            place, folder = f"PARTITION (trade_date = DATE'{date}')", f"{made}/trade_date={date}"
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {place} LOCATION '{folder}'")
            self.spark.sql(f"ALTER TABLE {self.name} {place} SET LOCATION '{folder}'")
            if date in self._current:
                self._replaced.append(self._current[date])
            self._current[date] = folder
