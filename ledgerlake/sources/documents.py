"""Strict reading of exported JSON documents, with wrapped ids, numbers and dates.

Exports of document stores wrap values that JSON has no type for, at any depth:
``{"$oid": "..."}``, ``{"$numberLong": "..."}``, ``{"$date": ...}``.  Documents are
parsed as variants, which keep each value's own type, so a value is only taken
if it fits its column; anything else fails the read instead of becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMBERS = {"$numberInt", "$numberLong", "$numberDouble", "$numberDecimal"}


def _get(value: Column, path: str, kind: str = "variant") -> Column:
    return F.variant_get(value, path, kind)


def _wrapped(value: Column, shape: Column, name: str) -> tuple[Column, Column]:
    """Whether a value is an object with just the text ``name``, and that text."""
    return shape == f"OBJECT<`{name}`: STRING>", _get(value, f"$['{name}']", "string")


def _time(value: Column, shape: Column, kind: T.DataType) -> Column:
    """A time in ISO form or in milliseconds since 1970, wrapped, or a plain text; times without a zone are those of UTC."""
    inner = _get(value, "$['$date']")
    text = F.when(shape == "OBJECT<`$date`: STRING>", inner.cast("string"))
    millis = F.when(shape == "OBJECT<`$date`: BIGINT>", inner.cast("long"))
    millis = millis.when(shape == "OBJECT<`$date`: OBJECT<`$numberLong`: STRING>>", _get(value, "$['$date']['$numberLong']", "string").cast("long"))
    moment = F.coalesce(text.cast("timestamp"), F.timestamp_millis(millis))
    if isinstance(kind, T.TimestampNTZType):
        moment = F.convert_timezone(F.current_timezone(), F.lit("UTC"), moment.cast(kind))
    return F.coalesce(moment, F.when(shape == "STRING", value.cast("string")).cast(kind))


def typed(value: Column, kind: T.DataType, path: str) -> Column:
    """A variant as ``kind``; NULL only where it is missing or null, an error where it doesn't fit."""
    shape = F.schema_of_variant(value)
    wrong = F.raise_error(F.concat(F.lit(f"{path}: not a {kind.simpleString()}: "), F.to_json(value)))
    if isinstance(kind, T.StructType):
        fields = [typed(_get(value, f"$['{f.name}']"), f.dataType, f"{path}.{f.name}").alias(f.name) for f in kind.fields]
        found = F.when(shape.startswith("OBJECT"), F.struct(*fields))
    elif isinstance(kind, T.ArrayType):
        items = F.transform(value.cast("array<variant>"), lambda item: typed(item, kind.elementType, f"{path}[]"))
        found = F.when(shape.startswith("ARRAY"), items)
    elif isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        found = _time(value, shape, kind)
    elif isinstance(kind, T.StringType):
        is_id, text = _wrapped(value, shape, "$oid")
        found = F.when(shape == "STRING", value.cast("string")).when(is_id, text)
    elif isinstance(kind, T.BooleanType):
        found = F.when(shape == "BOOLEAN", value.cast("boolean"))
    else:
        fits = shape == "BIGINT"
        if not isinstance(kind, _WHOLE):
            fits = fits | (shape == "DOUBLE") | shape.startswith("DECIMAL")
        found = F.when(fits, value.cast(kind))
        for name in sorted(_NUMBERS):
            is_number, text = _wrapped(value, shape, name)
            found = found.when(is_number, text.cast(kind))
    return F.when(shape != "VOID", F.coalesce(found, wrong.cast(kind)))


def read_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON-lines documents with a declared schema, wrapped values unwrapped at any depth.

    A missing field and null are NULL, an empty array stays empty, fields outside
    the schema are ignored.  A line that is no JSON object, or a value that
    doesn't fit its column (3.7 or "3" for a whole number, 5 for a text), raises
    when an action reads it.
    """
    document = F.parse_json("value")
    row = spark.read.text(path).where(F.trim("value") != "").select(typed(document, schema, "document").alias("row"))
    return row.select([F.col("row")[f.name].alias(f.name) for f in schema.fields])
