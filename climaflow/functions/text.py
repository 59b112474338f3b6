"""Display text and JSON export of readings.

Numbers print as the shortest decimal that reads back to the same double,
without exponent or a trailing ``.0`` (``21.5``, ``63``, ``-0.25``).
Two-decimal text rounds the exact binary value, ties away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _plain_from_exponent(text: Column) -> Column:
    """Spells ``-d.dddE±n`` (Spark's text for very large or small doubles) in plain digits."""
    sign = F.regexp_extract(text, r"^(-?)", 1)
    lead = F.regexp_extract(text, r"^-?([0-9])", 1)
    frac = F.regexp_extract(text, r"^-?[0-9]\.([0-9]+)E", 1)
    exp = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).cast("int")
    digits = F.concat(lead, F.regexp_replace(frac, r"0+$", ""))
    n = F.length(digits)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    whole = F.concat(digits, F.repeat(F.lit("0"), exp + 1 - n))
    split = F.concat(F.substring(digits, F.lit(1), exp + 1), F.lit("."), F.substring(digits, exp + 2, n))
    plain = F.when(exp < 0, small).when(n <= exp + 1, whole).otherwise(split)
    return F.concat(sign, plain)


def number_text(x: Column) -> Column:
    """Shortest round-trip decimal text of a double, in plain notation."""
    text = x.cast("string")
    plain = F.regexp_replace(text, r"\.0$", "")
    return F.when(text.contains("E"), _plain_from_exponent(text)).otherwise(plain)


def label(x: Column, suffix: str, missing: str, zero_is_missing: bool = False) -> Column:
    """``<number><suffix>``, or ``missing`` for NULL (and for zero when asked)."""
    absent = x.isNull() | (x == 0) if zero_is_missing else x.isNull()
    return F.when(absent, F.lit(missing)).otherwise(F.concat(number_text(x), F.lit(suffix)))


def two_decimals(x: Column) -> Column:
    """Text with exactly two decimals, rounding the exact binary value half away from zero.

    A double that is a multiple of 1/8 is exact in few decimal digits, and
    only such values can sit exactly on a tie; ``format_string`` rounds those
    half-up.  Every other value is rounded by ``format_number``, which works
    on the exact binary value.  A negative value that rounds to zero keeps
    its sign (``-0.00``).
    """
    eighths = x * F.lit(8)
    exact = eighths == F.floor(eighths)
    return (
        F.when(x.isNull(), None)
        .when(exact, F.format_string("%.2f", x))
        .otherwise(F.call_function("format_number", x, F.lit("0.00")))
    )


def json_object(*cols: str) -> Column:
    """JSON text of an object holding the named columns; NULLs written as null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def json_list(*items: Column) -> Column:
    """JSON text of a positional list of mixed-type values; NULLs written as null."""
    return F.to_json(F.array(*[i.cast("variant") for i in items]))
