"""The field inventory on messages made up for the test."""

import datetime as dt

from tickbars.operators.inventory import field_inventory

START = dt.datetime(2029, 10, 1, 14, 0)


def inventory(spark, *texts):
    rows = [(text, START + dt.timedelta(seconds=at)) for at, text in enumerate(texts)]
    found = field_inventory(spark.createDataFrame(rows, "message STRING, recv_time TIMESTAMP"))
    return {(r.path, r.json_type): (r.occurrences, r.messages, r.first_seen.second, r.last_seen.second) for r in found.collect()}


def test_every_value_has_its_path_and_type(spark):
    found = inventory(
        spark,
        '{"type":"trade","data":[{"p":1.5,"v":2},{"p":1e2,"v":null}]}',
        ' {"data" : [ {"v":"2", "p":3, "ok":true} , [[]], -7 ], "type":"trade"} ',
    )
    assert found == {
        ("type", "string"): (2, 2, 0, 1), ("data", "array"): (2, 2, 0, 1), ("data[]", "object"): (3, 2, 0, 1),
        ("data[].p", "decimal"): (2, 1, 0, 0), ("data[].p", "integer"): (1, 1, 1, 1),
        ("data[].v", "integer"): (1, 1, 0, 0), ("data[].v", "null"): (1, 1, 0, 0), ("data[].v", "string"): (1, 1, 1, 1),
        ("data[].ok", "boolean"): (1, 1, 1, 1), ("data[]", "array"): (1, 1, 1, 1), ("data[][]", "array"): (1, 1, 1, 1),
        ("data[]", "integer"): (1, 1, 1, 1),
    }


def test_keys_count_as_sent_and_the_last_of_repeated_ones(spark):
    assert inventory(spark, '{"a":1,"A ":{"":{"é.b":0}},"a":"x"}') == {
        ("a", "string"): (1, 1, 0, 0), ("A ", "object"): (1, 1, 0, 0), ("A .", "object"): (1, 1, 0, 0), ("A ..é.b", "integer"): (1, 1, 0, 0),
    }


def test_messages_that_are_not_one_object_are_left_out(spark):
    assert inventory(spark, None, "", "[1]", "7", '{"a":1', '{"a":1} {"a":2}', '{"a":NaN}', "{'a':1}", "{}", "[" * 200_000) == {}


def test_very_long_numbers_and_half_characters(spark):
    assert inventory(spark, '{"n":' + "9" * 10_000 + ',"\\ud83d":1e999}') == {("n", "integer"): (1, 1, 0, 0), ("?", "decimal"): (1, 1, 0, 0)}
