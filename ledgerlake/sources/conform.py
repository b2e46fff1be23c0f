"""Conforming raw columns to a target schema on ingest.

Raw sheets mark missing values with text such as ``''``, ``'n/a'`` or
``'NaN'`` and may write whole numbers as ``3.0``.  Conforming turns the
markers into NULL and casts every column to its declared type in one
``select``, so it fuses into the scan's code-generated stage.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import MISSING_TOKENS, null_if_tokens

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _convert(c: Column, source: T.DataType, target: T.DataType, strict: bool) -> Column:
    cast = (lambda x, t: x.cast(t)) if strict else (lambda x, t: x.try_cast(t))
    if isinstance(target, _INTEGRAL) and not isinstance(source, _INTEGRAL):
        # through a decimal, so '3.0' and 3.0 load as 3; a fraction does not fit a whole number
        number = cast(c, T.DecimalType(38, 10))
        broken = F.lit(None)
        if strict:
            broken = F.raise_error(F.concat(F.lit("not a whole number: "), c.cast("string")))
        return F.when(number != F.floor(number), broken.cast(target)).otherwise(cast(number, target))
    if source == target:
        return c
    return cast(c, target)


def conform_schema(
    df: DataFrame,
    schema: T.StructType,
    null_tokens: Iterable[str] = MISSING_TOKENS,
    strict: bool = False,
) -> DataFrame:
    """Select ``schema``'s columns from ``df`` with markers cleared and types cast.

    Text columns keep their bytes apart from the exact ``null_tokens``.
    With ``strict`` a value that does not fit its type raises; otherwise it
    becomes NULL.
    """
    tokens = list(null_tokens)
    source_types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        source = source_types[field.name]
        if isinstance(source, T.StringType):
            c = null_if_tokens(c, tokens)
        cols.append(_convert(c, source, field.dataType, strict).alias(field.name))
    return df.select(*cols)
