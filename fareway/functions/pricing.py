"""Ride pricing with exact decimal arithmetic and half-up rounding to cents.

distance_fare = miles x per_mile; time_fare = minutes x per_minute;
subtotal = (distance_fare + time_fare + base) x surge; total = subtotal + tip;
each rounded to cents in turn.  Doubles enter with every digit of their
shortest text, products are exact, and the results leave as doubles.  A value
too large to price, or a product of more than 38 digits, gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The booking service's standard rates: base fare, per mile, per minute.
STANDARD_BASE = "2.50"
STANDARD_PER_MILE = "1.75"
STANDARD_PER_MINUTE = "0.35"

# Added to a decimal of 17 digits and cents, it still fits 38 digits exactly.
_ADDED = "decimal(37,20)"
_FARE = "decimal(19,2)"


def _dec(c: Column | str, t: str) -> Column:
    """The decimal that a number's shortest text states, or null where it doesn't fit."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string").try_cast(t)


def _cents(x: Column) -> Column:
    return F.round(x, 2).try_cast("decimal(20,2)")


def _with(value: Column, use) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _number(c: Column | str) -> Column:
    """A number's shortest text as a whole number and how many of its digits are decimals."""
    col = F.col(c) if isinstance(c, str) else c

    def parts(text):
        mantissa = F.substring_index(text, "E", 1)
        exponent = F.when(F.contains(text, F.lit("E")), F.substring_index(text, "E", -1).try_cast("int")).otherwise(0)
        point = F.instr(mantissa, ".")
        shown = F.when(point > 0, F.rtrim(mantissa, F.lit("0"))).otherwise(mantissa)
        return F.struct(
            F.replace(shown, F.lit("."), F.lit("")).try_cast("decimal(38,0)").alias("digits"),
            (F.when(point > 0, F.length(shown) - point).otherwise(0) - exponent).alias("decimals"),
        )

    return _with(col.cast("string"), parts)


def _product(a: Column | str, b: Column | str) -> Column:
    """The exact product of two numbers, rounded half up to cents."""

    def rounded(x):
        # Only the third decimal decides, so the digits after it can go.
        digits = F.concat(F.translate(x["digits"].cast("string"), "-", ""), F.repeat(F.lit("0"), 3 - x["decimals"]))
        decimals = F.greatest(x["decimals"], F.lit(3))
        digits = F.lpad(digits, F.greatest(F.length(digits), decimals + 1), "0")
        whole = F.length(digits) - decimals
        text = F.concat(F.substring(digits, F.lit(1), whole), F.lit("."), F.substring(digits, whole + 1, F.lit(3)))
        return F.when(x["digits"] < 0, -text.try_cast("decimal(21,3)")).otherwise(text.try_cast("decimal(21,3)"))

    product = _with(F.struct(_number(a).alias("a"), _number(b).alias("b")), lambda n: F.struct(
        F.try_multiply(n["a"]["digits"], n["b"]["digits"]).alias("digits"),
        (n["a"]["decimals"] + n["b"]["decimals"]).alias("decimals"),
    ))
    return _cents(_with(product, rounded))


def exact_amount(c: Column | str) -> Column:
    """A double as the decimal that its shortest text states, to 18 decimals; null from 10^20 up."""
    return _dec(c, "decimal(38,18)")


def exact_sum(c: Column | str) -> Column:
    """Sum of a double column as an exact decimal, so that equal totals compare equal."""
    return F.try_sum(exact_amount(c))


def price(
    distance: Column | str,
    minutes: Column | str,
    surge: Column | str,
    tip: Column | str,
    base: Column | str | None = None,
    per_mile: Column | str | None = None,
    per_minute: Column | str | None = None,
) -> dict[str, Column]:
    """The four fares of a ride as double columns.

    Rates default to the standard ones; pass columns to price by a rate
    card.  A null input nulls the fares that depend on it.
    """
    base_c = _dec(F.lit(STANDARD_BASE) if base is None else base, _ADDED)
    if base is not None:  # null if a digit was lost
        given = F.col(base) if isinstance(base, str) else base
        base_c = F.when(base_c.cast("double") == given.cast("double"), base_c)
    distance_fare = _product(distance, F.lit(STANDARD_PER_MILE) if per_mile is None else per_mile)
    time_fare = _product(minutes, F.lit(STANDARD_PER_MINUTE) if per_minute is None else per_minute)
    subtotal = _product((distance_fare + time_fare).try_cast(_FARE) + base_c, surge)
    total = _cents(subtotal.try_cast(_FARE) + _dec(tip, _ADDED))
    return {
        "distance_fare": distance_fare.cast("double"),
        "time_fare": time_fare.cast("double"),
        "subtotal": subtotal.cast("double"),
        "total_fare": total.cast("double"),
    }
