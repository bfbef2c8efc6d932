"""Column expressions shared by the operators.

Everything here returns a Spark ``Column`` built from ``pyspark.sql.functions``
so that it stays inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar labels and their orders, as shown in every period table.
SEASONS = ["Spring", "Summer", "Autumn", "Winter"]
WEEKDAYS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Field texts that load as missing values (pandas' default NA strings).
NULL_TOKENS = [
    "", "NA", "N/A", "null", "NULL", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN",
    "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "NaN", "None", "n/a", "nan",
]

# A number as text: optional sign, digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

DEG_TO_RAD = math.pi / 180.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: str | Column) -> Column:
    """NULL for NaN and +-infinity; the value otherwise.

    Missing readings arrive as NULL, NaN or infinities; every statistic treats
    them alike, so they are normalised to NULL once, on entry.
    """
    c = col(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(c)


def rnd(c: str | Column, digits: int = 3) -> Column:
    """Round half to even on the scaled value, as NumPy does.

    ``round`` in Spark rounds half up on the decimal value, which differs from
    NumPy on ties such as 0.0625, so the value is scaled and ``rint`` applied.
    """
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def season(ts: str | Column) -> Column:
    """Northern-hemisphere meteorological season of a UTC timestamp."""
    m = F.month(col(ts))
    return (
        F.when(m.isin(3, 4, 5), "Spring")
        .when(m.isin(6, 7, 8), "Summer")
        .when(m.isin(9, 10, 11), "Autumn")
        .otherwise("Winter")
    )


def season_order(season_col: str | Column) -> Column:
    return F.array_position(F.array(*[F.lit(s) for s in SEASONS]), col(season_col)).cast("int")


def weekday_name(ts: str | Column) -> Column:
    return F.date_format(col(ts), "EEE")


def month_name(ts: str | Column) -> Column:
    return F.date_format(col(ts), "MMM")


def minute_text(ts: str | Column) -> Column:
    """Timestamp as 'yyyy-MM-dd HH:mm' with the seconds cut off."""
    return F.date_format(col(ts), "yyyy-MM-dd HH:mm")


def null_token_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def parse_number(text: str | Column) -> Column:
    """The double a text spells after trimming, else NULL; non-finite results are NULL."""
    t = F.trim(col(text))
    parsed = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return finite_or_null(parsed)


def approx_quantiles(value: str | Column, qs: list[float], accuracy: int = 10000) -> Column:
    """Quantile sketch with rank error at most N / accuracy; bounded memory per group."""
    return F.percentile_approx(col(value), F.array(*[F.lit(float(q)) for q in qs]), accuracy)


_JAVA_SCI = r"^(-?)([0-9])\.([0-9]*)E(-?[0-9]+)$"


def shortest_text(c: str | Column) -> Column:
    """A double as the shortest decimal text that reads back to it, in Python's notation.

    Spark renders doubles as Java does, with an exponent below 1e-3 and from
    1e7 (``1.0E-5``, ``1.2345678E7``). The digits are kept and the notation
    rewritten: plain decimals for exponents -4 to 15, else ``d.ddde-XX``.
    NULL stays NULL.
    """
    java = col(c).cast("string")
    sign = F.regexp_extract(java, _JAVA_SCI, 1)
    lead = F.regexp_extract(java, _JAVA_SCI, 2)
    frac = F.regexp_replace(F.regexp_extract(java, _JAVA_SCI, 3), "0+$", "")
    exp = F.regexp_extract(java, _JAVA_SCI, 4).try_cast("int")
    digits = F.concat(lead, frac)
    n = F.length(digits)
    whole = F.when(exp + 1 >= n, F.rpad(digits, exp + 1, "0")).otherwise(digits.substr(F.lit(1), exp + 1))
    rest = F.when(exp + 1 >= n, F.lit("0")).otherwise(digits.substr(exp + 2, n - exp - 1))
    plain_big = F.concat(sign, whole, F.lit("."), rest)
    plain_small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    sci = F.concat(
        sign,
        lead,
        F.when(F.length(frac) > 0, F.concat(F.lit("."), frac)).otherwise(F.lit("")),
        F.lit("e"),
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exp).cast("string"), 2, "0"),
    )
    return (
        F.when(exp.isNull(), java)
        .when((exp >= 0) & (exp < 16), plain_big)
        .when((exp < 0) & (exp >= -4), plain_small)
        .otherwise(sci)
    )
