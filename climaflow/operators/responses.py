"""Provider responses: turn landed poll results into topic messages.

A landed response is ``(seq, requested_city, polled_at, status_code,
body)``.  The weather provider answers with a nested document that is
normalized to four fields; the air provider wraps a station object in
``{"status": "ok", "data": ...}``, which is unwrapped and forwarded whole.
Responses that a poller would skip are reported with their cause instead of
being lost in a log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climaflow.functions import json_fields as J
from climaflow.operators.filtering import keep_rows

_JSON, _TOP = "_body_json", "_body_top"


def _parsed(responses: DataFrame) -> DataFrame:
    first = responses.withColumn(_TOP, J.first_char(F.col("body")))
    return first.withColumn(_JSON, J.parse_json_text(F.col("body"), F.col(_TOP)))


def _subs(df: DataFrame, paths: dict[str, str]) -> DataFrame:
    staged = df.select("*", *[J.field(F.col(_JSON), p).alias(f"_f_{n}") for n, p in paths.items()])
    return staged.select("*", *[J.kind(F.col(f"_f_{n}")).alias(f"_k_{n}") for n in paths])


def _s(n: str) -> tuple[Column, Column]:
    return F.col(f"_f_{n}"), F.col(f"_k_{n}")


def _k(n: str) -> Column:
    return F.col(f"_k_{n}")


def _extra(ok: Column, extra: dict[str, str] | None) -> list[Column]:
    """The VARIANT at each JSON path of an accepted body, under the given names."""
    return [F.when(ok, J.field(F.col(_JSON), path)).alias(name) for name, path in (extra or {}).items()]


def check_weather_responses(responses: DataFrame, extra: dict[str, str] | None = None) -> DataFrame:
    """Every weather response with ``cause`` (NULL when accepted) and the normalized fields.

    Accepted: a status below 400 and a JSON object body holding ``name``,
    ``main`` (an object with ``temp`` and ``humidity``) and ``dt``; an
    explicit null counts as present.  ``city`` is the body's ``name`` (not
    the requested city), measures are JSON numbers, ``timestamp`` is a whole
    JSON number.  ``extra`` maps column names to further JSON paths of the body.
    """
    paths = {"name": "$.name", "main": "$.main", "temp": "$.main.temp", "hum": "$.main.humidity", "dt": "$.dt"}
    df = _subs(_parsed(responses), paths)
    status = F.col("status_code")
    complete = (
        (F.col(_TOP) == "{") & _k("name").isNotNull() & (_k("main") == J.OBJECT)
        & _k("temp").isNotNull() & _k("hum").isNotNull() & _k("dt").isNotNull()
    )
    cause = (
        F.when(status.isNull(), F.lit("request_error"))
        .when(status >= 400, F.lit("http_error"))
        .when(F.col(_JSON).isNull(), F.lit("request_error"))
        .when(~complete, F.lit("provider_error"))
    )
    ok = cause.isNull()
    return df.select(
        *responses.columns,
        cause.alias("cause"),
        F.when(ok, J.string_value(*_s("name"))).alias("city"),
        F.when(ok, J.number_value(*_s("temp"))).alias("temperature"),
        F.when(ok, J.number_value(*_s("hum"))).alias("humidity"),
        F.when(ok, J.whole_number(*_s("dt"))).alias("timestamp"),
        *_extra(ok, extra),
    )


def normalize_weather(responses: DataFrame) -> DataFrame:
    """Accepted weather responses as ``(seq, city, temperature, humidity, timestamp)``."""
    checked = check_weather_responses(responses)
    return keep_rows(checked, F.col("cause").isNull(), ["seq", "city", "temperature", "humidity", "timestamp"])


def check_air_responses(responses: DataFrame, extra: dict[str, str] | None = None) -> DataFrame:
    """Every air response with ``cause`` (NULL when accepted) and ``data`` as JSON text.

    Accepted: status exactly 200, a JSON object body whose ``status`` is the
    string ``"ok"`` and which has a ``data`` key, where ``data`` is not an
    object with an ``error`` key, a string containing ``error``, or an array
    holding the string ``"error"``.  ``extra`` maps column names to further
    JSON paths of the body.
    """
    paths = {"status": "$.status", "data": "$.data", "err": "$.data.error"}
    df = _subs(_parsed(responses), paths)
    data, dk = _s("data")
    data_text = F.try_variant_get(data, "$", "string")
    data_items = F.try_variant_get(data, "$", "array<string>")
    flagged = (
        ((dk == J.OBJECT) & _k("err").isNotNull())
        | ((dk == J.STRING) & data_text.contains("error"))
        | ((dk == J.ARRAY) & F.coalesce(F.array_contains(data_items, "error"), F.lit(False)))
    )
    status_ok = F.coalesce(J.string_value(*_s("status")) == "ok", F.lit(False))
    accepted = (F.col(_TOP) == "{") & status_ok & dk.isNotNull() & ~flagged
    status = F.col("status_code")
    cause = (
        F.when(status.isNull(), F.lit("request_error"))
        .when(status != 200, F.lit("http_error"))
        .when(F.col(_JSON).isNull(), F.lit("request_error"))
        .when(~accepted, F.lit("provider_error"))
    )
    return df.select(
        *responses.columns,
        cause.alias("cause"),
        F.when(cause.isNull(), J.json_text(data)).alias("data"),
        *_extra(cause.isNull(), extra),
    )


def unwrap_air(responses: DataFrame) -> DataFrame:
    """Accepted air responses as ``(seq, data)``; ``data`` is the station object's JSON text."""
    checked = check_air_responses(responses)
    return keep_rows(checked, F.col("cause").isNull(), ["seq", "data"])


def response_failures(weather: DataFrame | None, air: DataFrame | None) -> DataFrame:
    """Skipped responses of both feeds as ``(feed, seq, requested_city, cause)``.

    Every response is either accepted by its normalizer or listed here.
    """
    parts = []
    if weather is not None:
        parts.append(check_weather_responses(weather).withColumn("feed", F.lit("weather")))
    if air is not None:
        parts.append(check_air_responses(air).withColumn("feed", F.lit("air")))
    cols = ["feed", "seq", "requested_city", "cause"]
    kept = [keep_rows(p, F.col("cause").isNotNull(), cols) for p in parts]
    out = kept[0]
    for p in kept[1:]:
        out = out.unionByName(p)
    return out
