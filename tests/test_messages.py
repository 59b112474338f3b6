"""Message jobs against a row-by-row Python statement of the same rules."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from climaflow.operators import messages as M
from tests.conftest import data_dir

SCALES = ["odd", "sf0.01"]


def log_rows(scale):
    rows = pq.read_table(f"{data_dir(scale)}/topic_log.parquet").to_pylist()
    once = {}
    for r in rows:
        once[(r["topic"], r["partition"], r["offset"])] = r
    return once


def by_record(df, key=("partition", "offset")):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def same_text(actual, expected):
    if isinstance(expected, tuple) and expected and expected[0] == "num":
        return actual is not None and float(actual) == expected[1]
    return actual == expected


def responses(scale, name):
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()


def test_text_after_a_complete_value_is_malformed(spark):
    """Made-up messages: a valid one followed by more text, and digits followed by a line break."""
    from climaflow.operators.messages import check_weather

    good = '{"city":"A","temperature":1,"humidity":2,"timestamp":3}'
    texts = [good, f" {good}\n", f'{good} {{"x":1}}', f"{good}garbage}}", f"{good}}}", f"{good}]}}", f'{good},"end of value"',
             good.replace("3", '"3\\n"')]
    rows = spark.createDataFrame([(0, i, bytearray(t.encode())) for i, t in enumerate(texts)],
                                 "partition int, offset long, value binary")
    got = {r["offset"]: r["reason"] for r in check_weather(rows).collect()}
    assert [got[i] for i in range(7)] == [None, None] + ["malformed_json"] * 5
    stored = {r["offset"]: r["timestamp"] for r in check_weather(rows).collect()}
    assert stored[7] is None or got[7] is not None


def test_air_responses_need_the_status_ok(spark):
    """Made-up responses without a status, or with one of another kind."""
    from climaflow.operators.responses import check_air_responses

    bodies = ['{"status":"ok","data":{"aqi":1}}', '{"data":{"aqi":1}}', '{"status":null,"data":{"aqi":1}}',
              '{"status":1,"data":{"aqi":1}}', '{"status":"OK","data":{"aqi":1}}']
    rows = spark.createDataFrame([(i, "c", None, 200, b) for i, b in enumerate(bodies)],
                                 "seq long, requested_city string, polled_at timestamp, status_code int, body string")
    got = {r["seq"]: r["cause"] for r in check_air_responses(rows).collect()}
    assert got == {0: None, 1: "provider_error", 2: "provider_error", 3: "provider_error", 4: "provider_error"}


NUMBERS = ["1757000000.0", "1.50", "1e3", "-0", "0", "0.0", "-1.5E-7", "12345678901234567890123456789012345678901234567890", "17"]


@pytest.mark.parametrize("number", NUMBERS)
def test_numbers_keep_their_text(spark, number):
    """Strings around the number are made up to look like numbers and like its surroundings."""
    noise = r'"a\"1.0": "-5 \\", "b": [1.0, "2.50\"", {"city": 7.70}]'
    weather = f'{{{noise}, "city": {number}, "temperature": 1.50, "humidity": "1", "timestamp": {number}, "z": "9"}}'
    air = f'{{{noise}, "city": {{"name": {number}}}, "aqi": 5.0, "iaqi": {{}}, "time": {{"iso": {number}, "v": 1}}}}'
    rows = spark.createDataFrame([(bytearray(weather.encode()), bytearray(air.encode()))], "weather binary, air binary")
    flat = M.flatten_weather(rows.select(F.col("weather").alias("value"))).first()
    assert (flat["city"], flat["temperature"], flat["humidity"], flat["timestamp"]) == (number, 1.5, None, number)
    flat = M.flatten_air(rows.select(F.col("air").alias("value"))).first()
    assert (flat["city"], flat["aqi"], flat["timestamp"]) == (number, 5.0, number)
    message = M.decode_air(rows.select(F.col("air").alias("value"))).first()["msg"]
    assert (message["city"]["name"], message["time"]["iso"], message["time"]["v"]) == (number, number, 1)
