"""Message-level operators: emptiness, routing, lenient and strict decoding.

A message is a row with a binary ``value`` holding UTF-8 JSON.  Every
function keeps the caller's other columns (``topic``, ``partition``,
``offset`` ...) and works per row, so it runs unchanged on a batch DataFrame
and on a stream.  Parsing happens once per row; later projections read the
parsed VARIANT.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climaflow.functions import json_fields as J
from climaflow.operators.filtering import keep_rows
from climaflow.schemas import AIR_TOPIC, WEATHER_TOPIC

_TEXT, _JSON, _TOP = "_msg_text", "_msg_json", "_msg_top"


def with_parsed(messages: DataFrame, value: str = "value") -> DataFrame:
    """Adds the decoded text, its first character (the top-level kind) and the parsed VARIANT."""
    staged = messages.withColumn(_TEXT, J.utf8_text(F.col(value)))
    staged = staged.withColumn(_TOP, J.first_char(F.col(_TEXT)))
    return staged.withColumn(_JSON, J.parse_json_text(F.col(_TEXT), F.col(_TOP)))


def _empty_value(value: Column) -> Column:
    return value.isNull() | (F.length(value) == 0)


def _falsy() -> Column:
    """On a parsed message: valid JSON whose top-level value is falsy."""
    return F.col(_JSON).isNotNull() & J.is_falsy_json(F.col(_TEXT), F.col(_TOP), F.col(_JSON))


def drop_empty(messages: DataFrame, value: str = "value") -> DataFrame:
    """Skips NULL or zero-length values and values whose JSON is falsy.

    Falsy JSON is ``null``, ``false``, a zero number, ``""``, ``[]`` or
    ``{}``.  Values that are not valid JSON are kept; strict validation
    rejects them later as malformed.
    """
    parsed = with_parsed(messages, value)
    keep = ~_empty_value(F.col(value)) & ~_falsy()
    return keep_rows(parsed, keep, messages.columns)


def route(messages: DataFrame) -> dict[str, DataFrame]:
    """Non-empty messages by feed; other topics (case variants included) are ignored."""
    return {
        "weather": drop_empty(messages.where(F.col("topic") == WEATHER_TOPIC)),
        "air": drop_empty(messages.where(F.col("topic") == AIR_TOPIC)),
    }


def routed(messages: DataFrame) -> DataFrame:
    """The routed messages as one DataFrame with a ``feed`` column."""
    kept = drop_empty(messages.where(F.col("topic").isin(WEATHER_TOPIC, AIR_TOPIC)))
    feed = F.when(F.col("topic") == WEATHER_TOPIC, "weather").otherwise("air")
    return kept.withColumn("feed", feed)


# ---------------------------------------------------------------------------
# Lenient projections (stream view): bad fields become NULL, no row is dropped.


def flatten_weather(messages: DataFrame, value: str = "value") -> DataFrame:
    """city, temperature, humidity and timestamp from weather messages.

    ``city`` and ``timestamp`` take a string's content or a number's JSON
    text; the measures take JSON numbers.  Any other kind, and any value that
    is not a JSON object, gives NULL.
    """
    parsed = with_parsed(messages, value)
    subs = {name: J.field(F.col(_JSON), f"$.{name}") for name in ("city", "temperature", "humidity", "timestamp")}
    staged = parsed.select("*", *[s.alias(f"_f_{n}") for n, s in subs.items()])
    kinds = staged.select("*", *[J.kind(F.col(f"_f_{n}")).alias(f"_k_{n}") for n in subs])

    def sub(n):
        return F.col(f"_f_{n}"), F.col(f"_k_{n}")

    out = kinds.select(
        *[c for c in messages.columns if c != value],
        J.text_value(*sub("city"), F.col(_TEXT), "$.city").alias("city"),
        J.number_value(*sub("temperature")).alias("temperature"),
        J.number_value(*sub("humidity")).alias("humidity"),
        J.text_value(*sub("timestamp"), F.col(_TEXT), "$.timestamp").alias("timestamp"),
    )
    return out


_AIR_FLAT = {
    "city": ("$.city.name", "text"),
    "aqi": ("$.aqi", "number"),
    "pm25": ("$.iaqi.pm25.v", "number"),
    "pm10": ("$.iaqi.pm10.v", "number"),
    "timestamp": ("$.time.iso", "text"),
}


def flatten_air(messages: DataFrame, value: str = "value") -> DataFrame:
    """station (``city.name``), aqi, pm25, pm10 and ISO time from air messages."""
    parsed = with_parsed(messages, value)
    staged = parsed.select(
        "*", *[J.field(F.col(_JSON), p).alias(f"_f_{n}") for n, (p, _) in _AIR_FLAT.items()]
    )
    kinds = staged.select("*", *[J.kind(F.col(f"_f_{n}")).alias(f"_k_{n}") for n in _AIR_FLAT])
    cols = []
    for n, (path, how) in _AIR_FLAT.items():
        s, k = F.col(f"_f_{n}"), F.col(f"_k_{n}")
        cols.append((J.text_value(s, k, F.col(_TEXT), path) if how == "text" else J.number_value(s, k)).alias(n))
    return kinds.select(*[c for c in messages.columns if c != value], *cols)


def decode(messages: DataFrame, schema, value: str = "value", name: str = "msg") -> DataFrame:
    """Decodes message bytes into ``schema`` with Spark's JSON reader; unknown fields are ignored.

    Spark's own leaf rules apply (a number read into a string field keeps
    its text, an object read into one becomes its JSON text).  For air
    messages, :func:`decode_air` applies stricter leaf rules.
    """
    text = J.utf8_text(F.col(value))
    return messages.select(*[c for c in messages.columns if c != value],
                           F.from_json(text, schema).alias(name))


def decode_air(messages: DataFrame, value: str = "value", name: str = "msg") -> DataFrame:
    """Decodes air messages into the nested record of :data:`AIR_MESSAGE_TYPE`.

    The record is NULL unless the value is a JSON object.  A nested record is
    NULL when its key is absent, null or not an object; a leaf of the wrong
    kind is NULL on its own.
    """
    parsed = with_parsed(messages, value)
    obj = F.col(_JSON).isNotNull() & (F.col(_TOP) == "{")
    paths = {
        "city": "$.city", "name": "$.city.name", "aqi": "$.aqi", "iaqi": "$.iaqi",
        "pm25": "$.iaqi.pm25", "pm25v": "$.iaqi.pm25.v", "pm10": "$.iaqi.pm10",
        "pm10v": "$.iaqi.pm10.v", "time": "$.time", "iso": "$.time.iso", "v": "$.time.v",
    }
    staged = parsed.select("*", *[J.field(F.col(_JSON), p).alias(f"_f_{n}") for n, p in paths.items()])
    kinds = staged.select("*", *[J.kind(F.col(f"_f_{n}")).alias(f"_k_{n}") for n in paths])

    def s(n):
        return F.col(f"_f_{n}"), F.col(f"_k_{n}")

    def is_obj(n):
        return F.col(f"_k_{n}") == J.OBJECT

    pm = {
        p: F.when(is_obj(p), F.struct(J.number_value(*s(p + "v")).alias("v")))
        for p in ("pm25", "pm10")
    }
    msg = F.when(
        obj,
        F.struct(
            F.when(is_obj("city"), F.struct(J.text_value(*s("name"), F.col(_TEXT), paths["name"]).alias("name"))).alias("city"),
            J.number_value(*s("aqi")).alias("aqi"),
            F.when(is_obj("iaqi"), F.struct(pm["pm25"].alias("pm25"), pm["pm10"].alias("pm10"))).alias("iaqi"),
            F.when(
                is_obj("time"),
                F.struct(J.text_value(*s("iso"), F.col(_TEXT), paths["iso"]).alias("iso"), J.whole_number(*s("v")).alias("v")),
            ).alias("time"),
        ),
    )
    return kinds.select(*[c for c in messages.columns if c != value], msg.alias(name))


# ---------------------------------------------------------------------------
# Strict validation (storage view).


@dataclass(frozen=True)
class PathRule:
    """One checked JSON path: required or optional, object or scalar."""

    path: str
    required: bool
    shape: str  # "object" or "scalar"


WEATHER_RULES = [
    PathRule("$.city", True, "scalar"),
    PathRule("$.temperature", True, "scalar"),
    PathRule("$.humidity", True, "scalar"),
    PathRule("$.timestamp", True, "scalar"),
]

AIR_RULES = [
    PathRule("$.city", True, "object"),
    PathRule("$.city.name", True, "scalar"),
    PathRule("$.aqi", True, "scalar"),
    PathRule("$.iaqi", True, "object"),
    PathRule("$.iaqi.pm25", False, "object"),
    PathRule("$.iaqi.pm25.v", False, "scalar"),
    PathRule("$.iaqi.pm10", False, "object"),
    PathRule("$.iaqi.pm10.v", False, "scalar"),
    PathRule("$.time", True, "object"),
    PathRule("$.time.v", True, "scalar"),
]


def _rule_fault(k: Column, rule: PathRule) -> Column:
    """NULL when the path passes its rule, else the rejection reason."""
    missing = F.lit("missing_field") if rule.required else F.lit(None).cast("string")
    if rule.shape == "object":
        wrong = k != J.OBJECT
    else:
        wrong = k.isin(J.OBJECT, J.ARRAY)
    return F.when(k.isNull(), missing).when(wrong, F.lit("bad_shape"))


def _with_rules(parsed: DataFrame, rules: list[PathRule], prefix: str = "_r",
                guard: Column | None = None) -> tuple[DataFrame, Column]:
    """Adds sub-values and kinds for each rule; returns the first-fault reason.

    A path below a value that is not an object reads as absent, so no guard
    on the top-level kind is needed here; the message-level checks run first.
    With ``guard``, paths are only read on rows where it holds.
    """
    names = [f"{prefix}{i}" for i in range(len(rules))]

    def read(path):
        sub = J.field(F.col(_JSON), path)
        return sub if guard is None else F.when(guard, sub)

    staged = parsed.select("*", *[read(r.path).alias(f"{n}_f") for n, r in zip(names, rules)])
    staged = staged.select("*", *[J.kind(F.col(f"{n}_f")).alias(f"{n}_k") for n in names])
    reason = None
    for n, r in zip(names, rules):
        fault = _rule_fault(F.col(f"{n}_k"), r)
        reason = fault if reason is None else F.coalesce(reason, fault)
    return staged, reason


def _message_reason(value: str, field_reason: Column) -> Column:
    return (
        F.when(_empty_value(F.col(value)), F.lit("empty"))
        .when(F.col(_JSON).isNull(), F.lit("malformed_json"))
        .when(J.is_falsy_json(F.col(_TEXT), F.col(_TOP), F.col(_JSON)), F.lit("empty"))
        .when(F.col(_TOP) != "{", F.lit("bad_shape"))
        .otherwise(field_reason)
    )


def _sub(i: int) -> tuple[Column, Column]:
    return F.col(f"_r{i}_f"), F.col(f"_r{i}_k")


def _staged_check(messages: DataFrame, value: str, rules: list[PathRule]) -> DataFrame:
    """Parsed messages with sub-values, kinds and ``reason`` as separate projections.

    Keeping each stage a column of its own keeps the generated code small:
    the reason chain is evaluated once, not once per output column.
    """
    parsed = with_parsed(messages, value)
    staged, field_reason = _with_rules(parsed, rules)
    return staged.withColumn("reason", _message_reason(value, field_reason))


def check_weather(messages: DataFrame, value: str = "value") -> DataFrame:
    """Strict weather validation: keeps every row and adds ``reason`` and the values.

    ``reason`` is NULL for an accepted message.  Values of rejected rows are
    meaningless and are NULL.
    """
    staged = _staged_check(messages, value, WEATHER_RULES)
    ok = F.col("reason").isNull()
    return staged.select(
        *[c for c in messages.columns if c != value],
        "reason",
        F.when(ok, J.string_value(*_sub(0))).alias("city"),
        F.when(ok, J.number_or_decimal_text(*_sub(1))).alias("temperature"),
        F.when(ok, J.number_or_decimal_text(*_sub(2))).alias("humidity"),
        F.when(ok, J.integer_or_digits(*_sub(3))).alias("timestamp"),
    )


def check_air(messages: DataFrame, value: str = "value", extra: dict[str, str] | None = None) -> DataFrame:
    """Strict air validation: keeps every row and adds ``reason`` and the values.

    ``city`` is the station name and ``timestamp`` is ``time.v``;
    ``time.iso`` is not used.  Pollutants are optional.  ``extra`` maps
    column names to JSON paths (for example ``{"tz": "$.time.tz"}``) whose
    VARIANT is read from the same parsed value, so nothing is parsed twice.
    """
    staged = _staged_check(messages, value, AIR_RULES)
    ok = F.col("reason").isNull()
    more = [F.when(ok, J.field(F.col(_JSON), path)).alias(name) for name, path in (extra or {}).items()]
    return staged.select(
        *[c for c in messages.columns if c != value],
        "reason",
        F.when(ok, J.string_value(*_sub(1))).alias("city"),
        F.when(ok, J.number_or_decimal_text(*_sub(2))).alias("aqi"),
        F.when(ok, J.number_or_decimal_text(*_sub(5))).alias("pm25"),
        F.when(ok, J.number_or_decimal_text(*_sub(7))).alias("pm10"),
        F.when(ok, J.integer_or_digits(*_sub(9))).alias("timestamp"),
        *more,
    )


def accepted(checked: DataFrame) -> DataFrame:
    """Rows of a ``check_*`` result that passed, without ``reason``."""
    return keep_rows(checked, F.col("reason").isNull(), [c for c in checked.columns if c != "reason"])


def rejected(checked: DataFrame) -> DataFrame:
    """Rows of a ``check_*`` result that failed, with ``reason``."""
    return keep_rows(checked, F.col("reason").isNotNull())


def validate_weather(messages: DataFrame, value: str = "value") -> DataFrame:
    """Accepted weather messages with city, temperature, humidity and timestamp."""
    return accepted(check_weather(messages, value))


def validate_air(messages: DataFrame, value: str = "value") -> DataFrame:
    """Accepted air messages with city, aqi, pm25, pm10 and timestamp."""
    return accepted(check_air(messages, value))


def rejects(messages: DataFrame, value: str = "value") -> DataFrame:
    """Feed messages strict validation skips, with ``reason``.

    Reasons, first match wins: ``empty`` (NULL or zero bytes),
    ``malformed_json``, ``empty`` (falsy JSON), ``bad_shape`` (not an
    object), then the first faulty field: ``missing_field`` or ``bad_shape``.
    Both feeds are checked in one pass over the log; each feed's paths are
    read only on its own topic's rows.
    """
    feeds = messages.where(F.col("topic").isin(WEATHER_TOPIC, AIR_TOPIC))
    parsed = with_parsed(feeds, value)
    is_weather = F.col("topic") == WEATHER_TOPIC
    staged, weather_reason = _with_rules(parsed, WEATHER_RULES, "_w", is_weather)
    staged, air_reason = _with_rules(staged, AIR_RULES, "_a", ~is_weather)
    field_reason = F.when(is_weather, weather_reason).otherwise(air_reason)
    checked = staged.withColumn("reason", _message_reason(value, field_reason))
    return rejected(checked.select(*[c for c in messages.columns if c != value], "reason"))


def optional_pollutants(messages: DataFrame, value: str = "value") -> DataFrame:
    """PM2.5 and PM10 of air messages whose ``iaqi`` is an object.

    ``ok`` is false when a pollutant is present but not an object (null
    included) or its ``v`` is an array or object; then both values are NULL.
    Otherwise absent pollutants or values give NULL.
    """
    parsed = with_parsed(messages, value)
    rules = [
        PathRule("$.iaqi", True, "object"),
        PathRule("$.iaqi.pm25", False, "object"),
        PathRule("$.iaqi.pm25.v", False, "scalar"),
        PathRule("$.iaqi.pm10", False, "object"),
        PathRule("$.iaqi.pm10.v", False, "scalar"),
    ]
    staged, _ = _with_rules(parsed, rules)
    has_iaqi = F.col("_r0_k") == J.OBJECT
    faults = [_rule_fault(F.col(f"_r{i}_k"), rules[i]) for i in range(1, 5)]
    ok = F.coalesce(*faults).isNull()
    out = staged.select(
        *[c for c in messages.columns if c != value],
        has_iaqi.alias("_has_iaqi"),
        ok.alias("ok"),
        F.when(ok, J.number_or_decimal_text(*_sub(2))).alias("pm25"),
        F.when(ok, J.number_or_decimal_text(*_sub(4))).alias("pm10"),
    )
    return keep_rows(out, F.col("_has_iaqi"), [c for c in out.columns if c != "_has_iaqi"])


def encode_air(readings: DataFrame) -> DataFrame:
    """Stored air readings as UTF-8 JSON air messages; NULLs are written as null."""
    record = F.struct(
        F.struct(F.col("city").alias("name")).alias("city"),
        F.col("aqi"),
        F.struct(
            F.struct(F.col("pm25").alias("v")).alias("pm25"),
            F.struct(F.col("pm10").alias("v")).alias("pm10"),
        ).alias("iaqi"),
        F.struct(F.col("timestamp").alias("v")).alias("time"),
    )
    return readings.select("id", encode_json(record).alias("value"))


def encode_weather(readings: DataFrame) -> DataFrame:
    """Weather rows as UTF-8 JSON weather messages with exactly four keys."""
    record = F.struct("city", "temperature", "humidity", "timestamp")
    return readings.select("id", encode_json(record).alias("value"))


def encode_json(record: Column) -> Column:
    """UTF-8 JSON bytes of a struct, writing NULL fields as null."""
    return F.to_json(record, {"ignoreNullFields": "false"}).cast("binary")
