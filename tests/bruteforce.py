"""Plain-Python statements of the message and response rules, row by row.

These are slow, single-machine restatements used only to check the Spark
jobs on small tables.
"""

from __future__ import annotations

import json
import re

_MISSING = object()
DECIMAL_TEXT = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")
DIGITS_TEXT = re.compile(r"^[0-9]+$")


class Invalid(Exception):
    pass


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Invalid("repeated key")
    return dict(pairs)


def _no_constants(name):
    raise Invalid(name)


def parse(text):
    """Parsed JSON, or raises Invalid (repeated keys and NaN count as invalid)."""
    try:
        return json.loads(text, object_pairs_hook=_no_dupes, parse_constant=_no_constants)
    except (ValueError, Invalid) as e:
        raise Invalid(str(e))


def decode(value):
    """(status, parsed) where status is 'empty', 'malformed' or 'ok'."""
    if value is None or len(value) == 0:
        return "empty", None
    if isinstance(value, (bytes, bytearray)):
        try:
            value = bytes(value).decode("utf-8")
        except UnicodeDecodeError:
            return "malformed", None
    try:
        return "ok", parse(value)
    except Invalid:
        return "malformed", None


def kind(x):
    if x is _MISSING:
        return "absent"
    if x is None:
        return "null"
    if isinstance(x, bool):
        return "boolean"
    if isinstance(x, (int, float)):
        return "number"
    if isinstance(x, str):
        return "string"
    if isinstance(x, list):
        return "array"
    return "object"


def falsy(x) -> bool:
    k = kind(x)
    return (k == "null" or (k == "boolean" and x is False) or (k == "number" and x == 0)
            or (k in ("string", "array", "object") and len(x) == 0))


def get(obj, path):
    cur = obj
    for p in path.split("."):
        if not isinstance(cur, dict) or p not in cur:
            return _MISSING
        cur = cur[p]
    return cur


def string_value(x):
    return x if kind(x) == "string" else None


def text_value(x):
    k = kind(x)
    if k == "string":
        return x
    if k == "number":
        return ("num", float(x))
    return None


def number_value(x):
    return float(x) if kind(x) == "number" else None


def number_or_decimal_text(x):
    k = kind(x)
    if k == "number":
        return float(x)
    if k == "string" and DECIMAL_TEXT.match(x):
        return float(x)
    return None


def integer_or_digits(x):
    if kind(x) == "number" and isinstance(x, int):
        return x if -(2 ** 63) <= x < 2 ** 63 else None
    if kind(x) == "string" and DIGITS_TEXT.match(x):
        v = int(x)
        return v if v < 2 ** 63 else None
    return None


def whole_number(x):
    if kind(x) != "number":
        return None
    if isinstance(x, int):
        return x
    return int(x) if x == x and abs(x) != float("inf") and float(x).is_integer() else None


WEATHER_RULES = [("city", True, "scalar"), ("temperature", True, "scalar"), ("humidity", True, "scalar"),
                 ("timestamp", True, "scalar")]
AIR_RULES = [("city", True, "object"), ("city.name", True, "scalar"), ("aqi", True, "scalar"),
             ("iaqi", True, "object"), ("iaqi.pm25", False, "object"), ("iaqi.pm25.v", False, "scalar"),
             ("iaqi.pm10", False, "object"), ("iaqi.pm10.v", False, "scalar"), ("time", True, "object"),
             ("time.v", True, "scalar")]


def _rule_fault(obj, rules):
    for path, required, shape in rules:
        k = kind(get(obj, path))
        if k == "absent":
            if required:
                return "missing_field"
            continue
        if shape == "object" and k != "object":
            return "bad_shape"
        if shape == "scalar" and k in ("object", "array"):
            return "bad_shape"
    return None


def reason(value, rules):
    status, obj = decode(value)
    if status == "empty":
        return "empty", None
    if status == "malformed":
        return "malformed_json", None
    if falsy(obj):
        return "empty", None
    if kind(obj) != "object":
        return "bad_shape", None
    return _rule_fault(obj, rules), obj


def validate_weather(value):
    r, obj = reason(value, WEATHER_RULES)
    if r is not None:
        return None
    return (string_value(obj["city"]), number_or_decimal_text(obj["temperature"]),
            number_or_decimal_text(obj["humidity"]), integer_or_digits(obj["timestamp"]))


def validate_air(value):
    r, obj = reason(value, AIR_RULES)
    if r is not None:
        return None
    return (string_value(get(obj, "city.name")), number_or_decimal_text(obj["aqi"]),
            number_or_decimal_text(get(obj, "iaqi.pm25.v")), number_or_decimal_text(get(obj, "iaqi.pm10.v")),
            integer_or_digits(get(obj, "time.v")))


def flatten_weather(value):
    status, obj = decode(value)
    if status != "ok" or kind(obj) != "object":
        return (None, None, None, None)
    return (text_value(get(obj, "city")), number_value(get(obj, "temperature")),
            number_value(get(obj, "humidity")), text_value(get(obj, "timestamp")))


def flatten_air(value):
    status, obj = decode(value)
    if status != "ok" or kind(obj) != "object":
        return (None, None, None, None, None)
    return (text_value(get(obj, "city.name")), number_value(get(obj, "aqi")),
            number_value(get(obj, "iaqi.pm25.v")), number_value(get(obj, "iaqi.pm10.v")),
            text_value(get(obj, "time.iso")))


def is_empty_message(value) -> bool:
    status, obj = decode(value)
    return status == "empty" or (status == "ok" and falsy(obj))


def weather_response(status_code, body):
    """(cause, normalized row or None)."""
    if status_code is None:
        return "request_error", None
    if status_code >= 400:
        return "http_error", None
    st, obj = decode(body)
    if st != "ok":
        return "request_error", None
    main = get(obj, "main")
    ok = (kind(obj) == "object" and kind(get(obj, "name")) != "absent" and kind(main) == "object"
          and kind(get(obj, "main.temp")) != "absent" and kind(get(obj, "main.humidity")) != "absent"
          and kind(get(obj, "dt")) != "absent")
    if not ok:
        return "provider_error", None
    return None, (string_value(obj["name"]), number_value(main["temp"]), number_value(main["humidity"]),
                  whole_number(obj["dt"]))


def air_response(status_code, body):
    """(cause, data value or None)."""
    if status_code is None:
        return "request_error", None
    if status_code != 200:
        return "http_error", None
    st, obj = decode(body)
    if st != "ok":
        return "request_error", None
    if kind(obj) != "object" or obj.get("status") != "ok" or "data" not in obj:
        return "provider_error", None
    data = obj["data"]
    k = kind(data)
    flagged = ((k == "object" and "error" in data) or (k == "string" and "error" in data)
               or (k == "array" and "error" in [x for x in data if isinstance(x, str)]))
    if flagged:
        return "provider_error", None
    return None, data
