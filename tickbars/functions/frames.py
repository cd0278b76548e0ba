"""Column expressions that read trade envelopes out of raw JSON text.

A frame is one JSON message. It is *data* when it is a JSON object with a key
named `data`, *control* when it is an object without that key, and *rejected*
when ingest could not forward it:

* `bad_json`  - the text is null or not one JSON object;
* `bad_data`  - `data` holds null or something other than an array;
* `bad_trade` - an element of `data` is null, not an object, or has no `s`.

The envelope is parsed once with a fixed schema (mistyped fields become null
and the trade is kept). Whether `data` is present at all comes from the list
of top-level keys, which tells a missing key from a JSON null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickbars import schemas

# Parser options: a quoted number is not a number, and the text of a record
# that fails any field lands in the corrupt-record field.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": schemas.CORRUPT_FIELD,
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}

_RAW_ELEMENTS = T.StructType([T.StructField("data", T.ArrayType(T.StringType()), True)])

DATA = "data"
CONTROL = "control"
REJECTED = "rejected"
BAD_JSON = "bad_json"
BAD_DATA = "bad_data"
BAD_TRADE = "bad_trade"


def binary_to_text(value: Column) -> Column:
    """UTF-8 bytes as text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def top_level_keys(text: Column) -> Column:
    """Keys of the outermost JSON object; null when text is not exactly one JSON object."""
    strict = ~F.contains(text, F.lit("'")) | F.from_json(text, "map<string,string>", {"allowSingleQuotes": "false"}).isNotNull()
    return F.when(is_one_value(text) & strict, F.json_object_keys(text))


def is_one_value(text: Column) -> Column:
    """True when text is one JSON value with nothing after it, which the JSON functions do not check.

    As the first of two array elements, a value with anything behind it gives
    another length or no array.
    """
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2, F.lit(False))


def frame_keys(text: Column, envelope: Column) -> Column:
    """What the frame rules need of the top-level keys: null for no JSON object, else the keys.

    When the typed parse read a `data` array with no field out of place, the
    text is already known to be an object holding `data`, and ['data']
    stands in for the key list; only the other frames are tokenized again.
    """
    proven = envelope.getField("data").isNotNull() & envelope.getField(schemas.CORRUPT_FIELD).isNull()
    return F.when(~is_one_value(text), F.lit(None)).when(proven, F.array(F.lit("data"))).otherwise(top_level_keys(text))


def parse_envelope(text: Column) -> Column:
    """Envelope struct (type, data, corrupt-record text) under the fixed schema."""
    return F.from_json(text, schemas.ENVELOPE_WITH_CORRUPT, _JSON_OPTIONS)


def envelope_trades(text: Column, keys: Column, envelope: Column) -> Column:
    """The trade array of a parsed envelope, element for element.

    The typed parse nulls the whole array when one element is not an object
    (for example a number). Only for such records the array is read again as
    raw element texts, and each element parsed on its own, so the array keeps
    its length and the odd element becomes null.
    """
    raw = F.from_json(text, _RAW_ELEMENTS, {"allowNonNumericNumbers": "false"}).getField("data")
    reparsed = F.transform(raw, lambda e: F.from_json(e, schemas.TRADE, {"allowNonNumericNumbers": "false"}))
    data = envelope.getField("data")
    needs_second_look = (
        data.isNull()
        & envelope.getField(schemas.CORRUPT_FIELD).isNotNull()
        & F.array_contains(keys, "data")
    )
    return F.when(needs_second_look, reparsed).otherwise(data)


def has_data_key(keys: Column) -> Column:
    return F.coalesce(F.array_contains(keys, "data"), F.lit(False))


def rejection_reason(keys: Column, trades: Column) -> Column:
    """Why ingest rejects a frame, or null when it does not."""
    bad_trade = F.exists(trades, lambda t: t.isNull() | t.getField("s").isNull())
    return (
        F.when(keys.isNull(), F.lit(BAD_JSON))
        .when(has_data_key(keys) & trades.isNull(), F.lit(BAD_DATA))
        .when(has_data_key(keys) & bad_trade, F.lit(BAD_TRADE))
    )


def frame_status(keys: Column, reason: Column) -> Column:
    return (
        F.when(reason.isNotNull(), F.lit(REJECTED))
        .when(has_data_key(keys), F.lit(DATA))
        .otherwise(F.lit(CONTROL))
    )


# A text field followed by something else than a text or null, or codes with such an element. Texts
# that merely look so match too, so a match only says that the types are worth a look.
_MAYBE_MISTYPED = r'"(?:type|s|company)"\s*+:\s*+[^"n]|"c"\s*+:\s*+\[(?:[\s,]|"(?:[^"\\]|\\.)*+"|null)*+[^\]]'


def has_mistyped_text(text: Column) -> Column:
    """True when a text field of the envelope holds a number, boolean, object or array.

    The typed parse turns such values into text without a complaint.
    """
    wrong = lambda value, *right: F.coalesce(~F.schema_of_variant(value).isin("VOID", *right), F.lit(False))
    whole = F.try_parse_json(text)
    trades = F.try_variant_get(whole, "$.data", "array<struct<s:variant,company:variant,c:variant>>")
    in_trade = lambda t: wrong(t["s"], "STRING") | wrong(t["company"], "STRING") | wrong(t["c"], "ARRAY<STRING>", "ARRAY<VOID>")
    mistyped = wrong(F.try_variant_get(whole, "$.type", "variant"), "STRING") | F.coalesce(F.exists(trades, in_trade), F.lit(False))
    return F.when(F.regexp_like(text, F.lit(_MAYBE_MISTYPED)), mistyped).otherwise(F.lit(False))


def is_malformed(text: Column, keys: Column, envelope: Column) -> Column:
    """True when the text is not a JSON object or a field does not fit the schema."""
    return keys.isNull() | envelope.isNull() | envelope.getField(schemas.CORRUPT_FIELD).isNotNull() | has_mistyped_text(text)


def typed_trade(trade: Column) -> Column:
    """A trade with its wire fields in schema order (drops the parse helper fields)."""
    return F.struct(*[trade.getField(f.name).alias(f.name) for f in schemas.TRADE.fields])
