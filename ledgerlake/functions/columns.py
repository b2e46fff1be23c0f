"""Small Column helpers shared by the queries.

All of them build JVM-side expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.schemas import MONEY, MONEY_SUM

# How reports print a missing value: the letters n and a around a backslash.
NA_LABEL = "n\\a"
# Cell values that mean "missing" in the raw sheets.
MISSING_TOKENS = ("", "n/a", "NaN")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A price as exact cents, rounded half up from its float value."""
    return _col(c).cast(MONEY)


def line_revenue(quantity: Column | str = "quantity",
                 price: Column | str = "item_list_price_at_sale") -> Column:
    """Whole quantity times the price in cents, as an exact decimal."""
    return (_col(quantity).cast("bigint") * money(price)).cast(MONEY_SUM)


def truncate_decimal(c: Column | str, scale: int = 2) -> Column:
    """Cut a decimal toward zero at ``scale`` places (Spark's trunc takes dates)."""
    x = _col(c)
    return F.when(x >= 0, F.floor(x, F.lit(scale))).otherwise(F.ceil(x, F.lit(scale))).cast(
        MONEY_SUM if scale == 2 else f"decimal(38,{scale})"
    )


def floor_div(numerator: Column | str, denominator: Column | str) -> Column:
    """floor(n / d) for whole numbers and d > 0, without rounding.

    ``n - pmod(n, d)`` is an exact multiple of ``d``, so the decimal division
    that follows has no remainder to round; a plain decimal division would
    round at six places first and can land on the wrong side of a whole
    number when counts are large.
    """
    n = _col(numerator).cast("decimal(38,0)")
    d = _col(denominator).cast("decimal(38,0)")
    return ((n - F.pmod(n, d)) / d).cast("decimal(38,0)")


def truncated_mean(total: Column | str, count: Column | str, scale: int = 2) -> Column:
    """``total / count`` cut toward zero at ``scale`` places, computed exactly.

    NULL when the count is zero or null.
    """
    factor = F.lit(10 ** scale).cast("decimal(38,0)")
    scaled = (_col(total) * factor).cast("decimal(38,0)")
    d = _col(count).cast("decimal(38,0)")
    cut = F.when(scaled >= 0, floor_div(scaled, d)).otherwise(-floor_div(-scaled, d))
    return F.when(d > 0, (cut / factor).cast(f"decimal(38,{scale})"))


def ratio_half_up(numerator: Column | str, denominator: Column | str, scale: int = 3) -> Column:
    """``numerator / denominator`` for whole numbers, rounded half up exactly.

    Rounds with integer arithmetic, floor((2 * |n| * 10^s + d) / (2 * d)), so
    a mean lying exactly on a half is never pushed the wrong way by a binary
    fraction.  NULL when the denominator is null or zero.
    """
    n = _col(numerator).cast("decimal(38,0)")
    d = _col(denominator).cast("decimal(38,0)")
    factor = F.lit(10 ** scale).cast("decimal(38,0)")
    magnitude = floor_div(F.abs(n) * factor * 2 + d, d * 2)
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    return F.when(d > 0, signed.cast("double") / F.lit(float(10 ** scale)))


def null_if_tokens(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Turn the exact missing-value markers of a text column into NULL."""
    x = _col(c)
    return F.when(x.isin(list(tokens)), F.lit(None).cast("string")).otherwise(x)


def na_label(c: Column | str) -> Column:
    """Print NULL as the report label for a missing value."""
    return F.coalesce(_col(c), F.lit(NA_LABEL))


def age_years(dob: Column | str, as_of: Column | str) -> Column:
    """Completed years from ``dob`` to ``as_of``.

    The birthday counts once month and day reach the birth date's, so a
    29 February birthday counts on 1 March in common years.
    """
    b, a = _col(dob), _col(as_of)
    before_birthday = (F.month(a) * 100 + F.dayofmonth(a)) < (F.month(b) * 100 + F.dayofmonth(b))
    return F.year(a) - F.year(b) - F.when(before_birthday, 1).otherwise(0)


def minus_one_year(c: Column | str) -> Column:
    """The same day one calendar year earlier; 29 February goes to 28 February."""
    return F.add_months(_col(c), -12)


def first_element(c: Column | str) -> Column:
    """The first element of an array; NULL for a null or empty array."""
    return F.get(_col(c), 0)


def day_month_text(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """``yyyy-dd-MM`` text from integer parts, each zero-padded; never validated."""
    return F.concat_ws(
        "-",
        _col(year).cast("string"),
        F.lpad(_col(day).cast("string"), 2, "0"),
        F.lpad(_col(month).cast("string"), 2, "0"),
    )


def date_from_parts(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The date of integer parts, NULL when they form no valid date."""
    text = F.format_string("%04d-%02d-%02d", _col(year), _col(month), _col(day))
    return F.try_to_date(text, "yyyy-MM-dd")


def split_and_index(c: Column | str, sep: str, index: int) -> Column:
    """Part ``index`` (zero-based) of text split on a literal separator."""
    return F.get(F.split(_col(c), re.escape(sep)), index)
