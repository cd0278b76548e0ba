"""A bar table read by name: the same rows after combining files, and no empty date at any step."""

import uuid

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows, duck, rows_of_spark
from tickbars.plans import table as P
from tickbars.sources.named_table import NamedBarTable
from tickbars.sources.tables import read_table


@pytest.fixture
def table(spark, sf01, scratch):
    made = NamedBarTable(spark, f"{scratch}/{uuid.uuid4().hex}", f"named_{uuid.uuid4().hex}")
    made.load(read_table(spark, sf01, "bar_history"))
    yield made
    spark.sql(f"DROP TABLE {made.name}")


def _more(table, seconds=1):
    """A copy of the table's first bars, moved by some seconds so that their keys are new."""
    return table.bars().orderBy("trade_time", "symbol").limit(50).withColumn("trade_time", F.col("trade_time") + F.expr(f"INTERVAL {seconds} SECONDS"))


def test_job_twice_on_one_table(spark, sf01, scratch):
    path, name = f"{scratch}/maintained", f"maintained_{uuid.uuid4().hex}"
    for _ in range(2):
        assert_matches_sql(P.bar_table_maintenance(spark, sf01, path, name), duck(sf01), P.BAR_TABLE_MAINTENANCE_SQL, label="maintenance")
    assert_matches_sql(spark.table(name).drop("trade_date"), duck(sf01), P.BAR_UPSERT_CORRECTIONS_SQL, label="rows")
    spark.sql(f"DROP TABLE {name}")


def test_combining_files_keeps_every_row(table):
    for i in (1, 2, 3):
        table.merge(_more(table, i))
    before, many = rows_of_spark(table.bars()), {r.trade_date: r.files for r in table.files().collect()}
    dates = table.compact()
    files = {r.trade_date: r.files for r in table.files().collect()}
    assert dates and all(files[d] == 1 < many[d] for d in dates) and set(files) == set(many)
    assert_same_rows(rows_of_spark(table.bars()), before, "after combining")
    assert table.compact() == []
    assert table.compact(file_bytes=4000) == []  # a single file is never split
    table.remove_replaced()
    assert_same_rows(rows_of_spark(table.bars()), before, "after removing replaced folders")


def test_a_query_begun_before_the_switch_ends_on_the_old_rows(table):
    began = table.bars()
    files = began.inputFiles()
    before = rows_of_spark(began)
    table.merge(table.bars().withColumn("total_volume", F.lit(7).cast("long")))
    assert {r.total_volume for r in table.bars().collect()} == {7}
    assert_same_rows(rows_of_spark(table.spark.read.parquet(*files)), before, "old files")


def test_a_stop_while_switching_loses_nothing(table, monkeypatch):
    new = table.bars().withColumn("total_volume", F.lit(7).cast("long"))
    rows, dates, sql, switched = table.bars().count(), table.files().count(), type(table.spark).sql, []

    def stop_at_third(self, text, *args, **kwargs):
        if "SET LOCATION" in text:
            switched.append(text)
            if len(switched) == 3:
                raise InterruptedError
        return sql(self, text, *args, **kwargs)

    monkeypatch.setattr(type(table.spark), "sql", stop_at_third)
    with pytest.raises(InterruptedError):
        table.merge(new)
    monkeypatch.undo()
    assert dates > 3 and table.bars().count() == rows and table.files().count() == dates
    table.merge(new)
    assert table.bars().count() == rows and {r.total_volume for r in table.bars().collect()} == {7}
