"""Repair of the bars that the live stream lost or wrote without their late trades.

The live job drops trades that arrive behind its watermark, and withholds the
windows its watermark never reached. One aggregation over all ticks gives each
bar's complete values together with what the live job saw of it, so only bars
that differ are looked up, stored and merged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars import schemas
from tickbars.operators.bars import listed_bars
from tickbars.plans.bars import BARS_5S_SQL
from tickbars.plans.replay import WIDTH, emitted_bars, live_ticks, LIVE_TICKS_SQL
from tickbars.session import work_path
from tickbars.sources.bar_table import BarTable
from tickbars.sources.tables import read_table

MISSING, INCOMPLETE = "missing", "incomplete"


def damaged_bars(live: DataFrame, directory: DataFrame) -> DataFrame:
    """The complete bars, with reason and late_ticks, of windows that the live job got wrong.

    `live` has the ticks of `live_ticks`. A bar is `missing` if the live job
    never wrote it, and `incomplete` if it wrote it without `late_ticks` of its ticks.
    """
    seen = {"late_ticks": F.count_if("late"), "live_ticks": F.count_if(~F.col("late")), "last_mark": F.max("_final_wm")}
    bars = listed_bars(live, directory, WIDTH, extra=seen)
    written = (F.col("live_ticks") > 0) & (F.col("trade_time") + F.expr(f"INTERVAL {WIDTH}") <= F.col("last_mark"))
    reason = F.when(~written, MISSING).when(F.col("late_ticks") > 0, INCOMPLETE)
    return bars.withColumn("reason", reason).where("reason IS NOT NULL").select(*schemas.BAR_COLUMNS, "reason", "late_ticks")


def repair(table: BarTable, live: DataFrame, directory: DataFrame, report: str) -> DataFrame:
    """Merge the complete values of damaged bars into `table`; returns them as kept at the path `report`.

    The bars are stored before the merge, which replaces rows by key: a repair
    that stopped can be run again, and running it twice changes nothing.
    """
    damaged_bars(live, directory).write.mode("overwrite").parquet(report)
    repaired = table.spark.read.parquet(report)
    table.merge(repaired.select(*schemas.BAR_COLUMNS), check_keys=False)
    return repaired


def late_trade_repair(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Repair the bar table that a live run over the topic left, and list the repaired bars."""
    root = path or work_path(spark, "late-trade-repair")
    directory, live = read_table(spark, folder, "symbol_directory"), live_ticks(spark, folder)
    table = BarTable(spark, f"{root}/bars")
    table.load(read_table(spark, folder, "bar_history"))
    table.merge(emitted_bars(live, directory), check_keys=False)
    return repair(table, live, directory, f"{root}/repaired")


# Reference SQL (DuckDB dialect), used by tests.

LATE_TRADE_REPAIR_SQL = f"""
WITH live AS (
  SELECT symbol, end_us, count(*) FILTER (end_us <= wm) AS late_ticks, count(*) FILTER (end_us > wm) AS seen, max(final_wm) AS final_wm
  FROM ({LIVE_TICKS_SQL}) GROUP BY symbol, end_us
)
SELECT b.*, CASE WHEN seen = 0 OR end_us > final_wm THEN 'missing' ELSE 'incomplete' END AS reason, late_ticks
FROM ({BARS_5S_SQL}) b JOIN live ON b.symbol IS NOT DISTINCT FROM live.symbol AND epoch_us(b.trade_time) + 5000000 = end_us
WHERE seen = 0 OR end_us > final_wm OR late_ticks > 0
"""
