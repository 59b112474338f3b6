"""Laws: coverage of validation, independence from partitioning, generated odd messages."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from climaflow.operators.messages import check_air, check_weather
from tests import bruteforce as B


# Made-up message values: every field takes any JSON kind, sometimes absent.
scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**12, 10**12),
                    st.floats(allow_nan=False, allow_infinity=False, width=32),
                    st.sampled_from(["", "-", "N/A", "14.3", "-0.5", "1757000000", "Valdoria", "x y"]))
values = st.one_of(scalars, st.lists(scalars, max_size=2), st.dictionaries(st.sampled_from(["v", "name"]), scalars,
                                                                           max_size=2))
_ABSENT = object()
maybe = st.one_of(st.just(_ABSENT), values)


def _obj(**fields):
    return {k: v for k, v in fields.items() if v is not _ABSENT}


weather_msgs = st.builds(_obj, city=maybe, temperature=maybe, humidity=maybe, timestamp=maybe, extra=maybe)
pollutant = st.one_of(st.just(_ABSENT), st.none(), scalars, st.builds(_obj, v=maybe))
air_msgs = st.builds(
    _obj,
    city=st.one_of(st.just(_ABSENT), values, st.builds(_obj, name=maybe)),
    aqi=maybe,
    iaqi=st.one_of(st.just(_ABSENT), values, st.builds(_obj, pm25=pollutant, pm10=pollutant)),
    time=st.one_of(st.just(_ABSENT), values, st.builds(_obj, v=maybe, iso=maybe)),
)
# Made up for the test: empty, falsy, truncated, repeated-key, invalid UTF-8 and NaN values.
raw = st.one_of(st.sampled_from([b"", b"null", b"{}", b"[]", b"0", b"false", b'""', b"{", b'{"a":1,"a":2}',
                                 b"\xff\xfe", b" {} ", b"[1]", b"-0.0", b'{"city":NaN}']), st.none())


def _run(spark, check, messages):
    rows = [(i, m) for i, m in enumerate(messages)]
    df = spark.createDataFrame(rows, "offset long, value binary")
    return {r["offset"]: r for r in check(df).collect()}


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(weather_msgs.map(lambda o: json.dumps(o).encode()), raw), min_size=150, max_size=250))
def test_generated_weather_messages(spark, messages):
    got = _run(spark, check_weather, messages)
    for i, m in enumerate(messages):
        reason, _ = B.reason(m, B.WEATHER_RULES)
        assert got[i]["reason"] == reason, m
        if reason is None:
            assert (got[i]["city"], got[i]["temperature"], got[i]["humidity"], got[i]["timestamp"]) == \
                B.validate_weather(m), m


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(air_msgs.map(lambda o: json.dumps(o).encode()), raw), min_size=150, max_size=250))
def test_generated_air_messages(spark, messages):
    got = _run(spark, check_air, messages)
    for i, m in enumerate(messages):
        reason, _ = B.reason(m, B.AIR_RULES)
        assert got[i]["reason"] == reason, m
        if reason is None:
            g = got[i]
            assert (g["city"], g["aqi"], g["pm25"], g["pm10"], g["timestamp"]) == B.validate_air(m), m
