"""JSON field access on message bytes, built on Spark's VARIANT type.

Validation needs distinctions that a typed ``from_json`` erases: an absent
key versus an explicit ``null``, a number versus a quoted number, an object
versus an array.  Each value is parsed once into a VARIANT; fields are then
read with ``try_variant_get`` and classified with ``schema_of_variant``.
Everything stays inside JVM expressions, so there is no Python in the hot path.

:func:`kind` returns a short type tag (NULL when the path is absent); the
top-level kind of a whole message is read from its first character.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = r"[ \t\n\r]"
_END = uuid.uuid4().hex  # drawn anew in each process, so no message can contain it
# What comes before the next number outside of strings, and that number.
_NUMBERS = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# A JSON number token, and numbers carried as text that validation accepts.
NUMBER_TOKEN = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
DIGITS_TEXT = r"^[0-9]+\z"


def utf8_text(value: Column) -> Column:
    """The bytes as text, or NULL when they are not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def first_char(text: Column) -> Column:
    """The first character after JSON white space ('' when there is none).

    For a valid JSON text it names the top-level kind: ``{`` object, ``[``
    array, ``"`` string, ``t``/``f`` boolean, ``n`` null, else a number.
    """
    return F.regexp_extract(text, rf"^{_WS}*(.)", 1)


def parse_json_text(text: Column, first: Column) -> Column:
    """VARIANT of a complete JSON text, or NULL when the text is not valid JSON.

    Repeated keys within one object and bare ``NaN`` are invalid.
    ``try_parse_json`` ignores what follows the first value, so the text is
    parsed as the first of two items: text after the value breaks the list, ends
    it early or moves the second item from its place.
    """
    def first_item(items: Column) -> Column:
        alone = (F.try_variant_get(items, "$[1]", "string") == _END) & F.try_variant_get(items, "$[2]", "variant").isNull()
        return F.when(alone, F.try_variant_get(items, "$[0]", "variant"))

    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    return F.when(first != "", F.transform(F.array(both), first_item)[0])  # the lambda reads one parse several times


def is_falsy_json(text: Column, first: Column, parsed: Column) -> Column:
    """True for null, false, a zero number, "", [] or {} (white space allowed)."""
    literal = text.rlike(rf'^{_WS}*(null|false|""|\[{_WS}*\]|\{{{_WS}*\}}){_WS}*$')
    zero = first.isin("-", "0") & (F.try_variant_get(parsed, "$", "double") == 0)
    return literal | zero


def field(parsed: Column, path: str) -> Column:
    """The sub-value at a JSON path (``$.a.b``); SQL NULL when the path is absent."""
    return F.try_variant_get(parsed, path, "variant")


OBJECT, ARRAY, STRING, BOOLEAN, NULL = "OBJE", "ARRA", "STRI", "BOOL", "VOID"
_NOT_NUMBERS = [OBJECT, ARRAY, STRING, BOOLEAN, NULL]


def kind(sub: Column) -> Column:
    """Type tag of a sub-value obtained with :func:`field`; NULL when absent.

    The tag is the first four letters of ``schema_of_variant``: ``OBJE``,
    ``ARRA``, ``STRI``, ``BOOL``, ``VOID`` (JSON null) or a numeric type.
    Compare it with the constants here or use :func:`is_number`.
    """
    return F.substring(F.schema_of_variant(sub), 1, 4)


def is_number(k: Column) -> Column:
    return k.isNotNull() & ~k.isin(*_NOT_NUMBERS)


def is_integer_token(k: Column) -> Column:
    """True when a number was written without fraction or exponent (type ``BIGINT``)."""
    return k == "BIGI"


def string_value(sub: Column, k: Column) -> Column:
    """A JSON string's content; NULL for every other kind."""
    return F.when(k == STRING, F.try_variant_get(sub, "$", "string"))


def text_value(sub: Column, k: Column, text: Column, path: str) -> Column:
    """A JSON string's content or a number's JSON text; NULL otherwise.

    A parsed number no longer knows how it was written (``1.50``, ``1e3``,
    ``-0``).  Only whole numbers other than zero read back as they were; for
    the rest, ``path`` is read once more from the JSON ``text`` with all its
    numbers in quotes.
    """
    plain = F.try_variant_get(sub, "$", "string")
    quoted = F.try_parse_json(F.regexp_replace(text, _NUMBERS, '$1"$2"'))
    return (F.when((k == STRING) | (is_integer_token(k) & (plain != "0")), plain)
            .when(is_number(k), F.try_variant_get(quoted, path, "string")))


def number_value(sub: Column, k: Column) -> Column:
    """A JSON number as a double; NULL for every other kind."""
    return F.when(is_number(k), F.try_variant_get(sub, "$", "double"))


def number_or_decimal_text(sub: Column, k: Column) -> Column:
    """A JSON number, or a string of an optional minus, digits and optional fraction."""
    s = F.try_variant_get(sub, "$", "string")
    return (
        F.when(is_number(k), F.try_variant_get(sub, "$", "double"))
        .when((k == STRING) & s.rlike(DECIMAL_TEXT), s.try_cast("double"))
    )


def integer_or_digits(sub: Column, k: Column) -> Column:
    """An integer JSON number, or a string of digits, as a bigint."""
    s = F.try_variant_get(sub, "$", "string")
    return (
        F.when(is_integer_token(k), F.try_variant_get(sub, "$", "bigint"))
        .when((k == STRING) & s.rlike(DIGITS_TEXT), s.try_cast("bigint"))
    )


def whole_number(sub: Column, k: Column) -> Column:
    """A JSON number whose value is whole (``1757000000`` or ``1757000000.0``)."""
    d = F.try_variant_get(sub, "$", "double")
    return F.when(
        is_number(k) & (d == F.floor(d)) & (F.abs(d) < F.lit(9.2e18)),
        F.try_variant_get(sub, "$", "decimal(38,0)").cast("bigint"),
    )


def json_text(sub: Column) -> Column:
    """JSON text of a sub-value."""
    return F.to_json(sub)
