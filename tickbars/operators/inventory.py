"""Which fields JSON messages carry, of which types, and since when.

A fixed schema passes over fields that it does not know and nulls those whose
type has changed. The inventory reads every value of every message instead.
"""

import json
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TYPE_NAMES = {str: "string", int: "integer", float: "decimal", bool: "boolean", type(None): "null", dict: "object", list: "array"}

FIELD = T.StructType().add("path", "string").add("json_type", "string").add("n", "long")


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def value_types(text: str | None) -> Counter:
    """How often each (path, JSON type) occurs in one message; empty when it is not one JSON object.

    Of a repeated key the last value counts. Text nested deeper than the
    parser goes (thousands of levels) counts as unreadable.
    """
    found = Counter()
    try:
        # Numbers only tell their type, so their digits need not be converted.
        message = json.loads(text or "", parse_int=len, parse_constant=_no_number)
    except (ValueError, RecursionError):
        return found
    todo = [(None, message)] if isinstance(message, dict) else []
    while todo:
        path, value = todo.pop()
        if isinstance(value, dict):
            inner = [(key if path is None else f"{path}.{key}", v) for key, v in value.items()]
        else:
            inner = [(f"{path}[]", v) for v in value]
        found.update((at, TYPE_NAMES[type(v)]) for at, v in inner)
        todo += [(at, v) for at, v in inner if isinstance(v, (dict, list))]
    return found


@F.pandas_udf(T.ArrayType(FIELD))
def _fields(texts: pd.Series) -> pd.Series:
    # Half of a surrogate pair, which JSON can escape, has no UTF-8 form.
    readable = lambda path: path.encode("utf-8", "replace").decode()
    return texts.map(lambda text: [{"path": readable(path), "json_type": kind, "n": n} for (path, kind), n in value_types(text).items()])


def field_inventory(messages: DataFrame, text_col: str = "message", time_col: str = "recv_time") -> DataFrame:
    """(path, json_type, occurrences, messages, first_seen, last_seen) over all values in JSON messages.

    A path joins the keys that lead to a value by dots, with [] for an array's
    elements. Tasks add up their own messages before the shuffle, so it
    carries a row per path, type and task.
    """
    fields = messages.select(F.col(time_col).alias("time"), F.inline(_fields(text_col)))
    return fields.groupBy("path", "json_type").agg(
        F.sum("n").alias("occurrences"),
        F.count("*").alias("messages"),
        F.min("time").alias("first_seen"),
        F.max("time").alias("last_seen"),
    )
