"""Parsing of topic payloads: quotes, place requests and change envelopes.

Everything here is a JVM column expression (``from_json`` plus VARIANT type
checks), so parsing stays inside whole-stage code generation and never calls
Python per message.

Strictness rules shared by all topics:

* the payload must be valid UTF-8 and exactly one JSON object: leading and
  trailing white space is allowed, trailing text and single quotes are not.
  Each payload is parsed once, wrapped in an array with an end mark;
* typed number fields accept JSON numbers (and the ``NaN`` token) only; a
  string, boolean or other type gives null;
* text fields accept JSON strings only, checked through a VARIANT parse of the
  field, so a number is not silently turned into text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark's column schema of a broker topic (what a Kafka source returns).
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Quote payload number fields, in published order; "Stock Splits" is renamed
# to Stock_Splits in flat rows.
QUOTE_NUMBERS = ["Open", "High", "Low", "Close", "Volume", "Dividends", "Stock Splits"]
QUOTE_COLUMNS = ["Open", "High", "Low", "Close", "Volume", "Dividends", "Stock_Splits"]

_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def decode_value(value: Column) -> Column:
    """Payload bytes as UTF-8 text; null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


# Closes the array that a payload is wrapped in.  Only text that is one complete
# JSON value leaves it in second place.
_END_MARK = "_payload_end"


def _wrapped(text: Column, schema: T.StructType) -> Column:
    """``[text, {end mark}]`` parsed with ``schema``, in one parse."""
    marked = T.StructType([*schema.fields, T.StructField(_END_MARK, T.IntegerType())])
    whole = F.concat(F.lit("["), text, F.lit(f',{{"{_END_MARK}":1}}]'))
    return F.from_json(whole, T.ArrayType(marked), {"allowSingleQuotes": "false"})


def _complete(arr: Column, text: Column) -> Column:
    """Whether the wrapped parse found exactly one object before the end mark."""
    return F.coalesce(
        (F.size(arr) == 2) & F.get(arr, 0).isNotNull() & F.get(arr, 0)[_END_MARK].isNull() & (F.get(arr, 1)[_END_MARK] == 1)
        & F.ltrim(text, F.lit(" \t\n\r")).startswith("{"), F.lit(False))


def parse_one_object(text: Column, schema: T.StructType) -> tuple[Column, Column]:
    """(ok, fields): ``text`` parsed as exactly one JSON object with ``schema``.

    A wrong-typed field still leaves the other fields readable.
    """
    arr = _wrapped(text, schema)
    return _complete(arr, text), F.get(arr, 0)


def parse_objects(df: DataFrame, text: Column, schema: T.StructType, name: str) -> DataFrame:
    """Adds ``<name>_ok`` and ``<name>`` (the parsed object) to ``df``.

    Same rules as :func:`parse_one_object`, but the parse runs in its own
    projection, so Spark evaluates ``from_json`` once per row even though the
    validity test and the fields all read its result.
    """
    arr, txt = f"_{name}_arr", f"_{name}_text"
    step = df.withColumn(txt, text).withColumn(arr, _wrapped(F.col(txt), schema))
    return step.withColumn(f"{name}_ok", _complete(F.col(arr), F.col(txt))).withColumn(name, F.get(F.col(arr), 0)).drop(arr, txt)


def is_one_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object (white space around it allowed)."""
    return parse_one_object(text, T.StructType([]))[0]


def variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def json_text(v: Column) -> Column:
    """A VARIANT field as text when it is a JSON string, else null."""
    return F.when(variant_type(v) == "STRING", F.variant_get(v, "$", "string"))


def json_number(v: Column) -> Column:
    """True when a VARIANT field holds a JSON number."""
    return F.coalesce(variant_type(v).rlike(_NUMERIC_VARIANT), F.lit(False))


def json_integer(v: Column) -> Column:
    """A VARIANT field as a 64-bit integer when it is a JSON number written without fraction or exponent, else null."""
    return F.when(variant_type(v) == "BIGINT", F.try_variant_get(v, "$", "bigint"))


def quote_schema(number_type: T.DataType = T.FloatType()) -> T.StructType:
    return T.StructType(
        [T.StructField(n, number_type) for n in QUOTE_NUMBERS] + [T.StructField("symbol", T.VariantType())]
    )


def quote_fields(ok: Column, p: Column) -> list[Column]:
    """Open .. Stock_Splits and Symbol of a parsed quote; all null unless ``ok``."""
    fields = [F.when(ok, p[n]).alias(c) for n, c in zip(QUOTE_NUMBERS, QUOTE_COLUMNS)]
    fields.append(F.when(ok, json_text(p["symbol"])).alias("Symbol"))
    return fields


# A quote's number sent as the text "NaN" or "Infinity", which the parser would read as that number.
_NUMBER_AS_TEXT = rf'''("(?:{"|".join(QUOTE_NUMBERS)})"\s*:\s*)"[+-]?(?:NaN|INF|Infinity)"'''


def quote_text(text: Column) -> Column:
    """A quote payload's text, with non-finite numbers sent as text set to null."""
    return F.regexp_replace(text, _NUMBER_AS_TEXT, "$1null")


def parse_quote(text: Column, number_type: T.DataType = T.FloatType()) -> Column:
    """Quote payload -> struct(Open .. Stock_Splits, Symbol); all null unless one object."""
    return F.struct(*quote_fields(*parse_one_object(quote_text(text), quote_schema(number_type))))


SYMBOL_ONLY = T.StructType([T.StructField("symbol", T.VariantType())])


def failure_reason(value: Column, ok: Column, p: Column) -> Column:
    """First reason a quote message cannot serve: null_value, bad_json, no_symbol; null if fine."""
    return (
        F.when(value.isNull(), "null_value")
        .when(~ok, "bad_json")
        .when(json_text(p["symbol"]).isNull(), "no_symbol")
    )


def quote_failure(value: Column) -> Column:
    """Column form of :func:`failure_reason` for one payload column."""
    return failure_reason(value, *parse_one_object(decode_value(value), SYMBOL_ONLY))


REQUEST_SCHEMA = T.StructType([T.StructField("coordinates", T.VariantType()), T.StructField("taste", T.VariantType())])


def parse_location_request(text: Column) -> Column:
    """Place request -> struct(lat, lon, taste, status).

    Valid when the payload is one JSON object whose ``coordinates`` is an
    array of exactly two JSON numbers with lat in [-90, 90] and lon in
    [-180, 180].  ``taste`` is the JSON string as sent, else null.
    """
    return request_fields(*parse_one_object(text, REQUEST_SCHEMA))


def request_fields(ok: Column, p: Column) -> Column:
    """struct(lat, lon, taste, status) of a parsed place request."""
    coords = F.try_variant_get(p["coordinates"], "$", "array<variant>")
    lat = F.try_variant_get(p["coordinates"], "$[0]", "double")
    lon = F.try_variant_get(p["coordinates"], "$[1]", "double")
    valid = (
        ok
        & F.coalesce(F.size(coords) == 2, F.lit(False))
        & json_number(F.get(coords, 0))
        & json_number(F.get(coords, 1))
        & F.coalesce(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0), F.lit(False))
    )
    return F.struct(
        F.when(valid, lat).alias("lat"),
        F.when(valid, lon).alias("lon"),
        F.when(ok, json_text(p["taste"])).alias("taste"),
        F.when(valid, "ok").otherwise("no_coordinates").alias("status"),
    )
