"""Labels and two-decimal text."""

from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from climaflow.functions.text import number_text, two_decimals


def shortest(x: float) -> str:
    s = repr(x)
    if "e" in s or "E" in s:
        s = format(Decimal(s), "f")
    if s.endswith(".0"):
        s = s[:-2]
    return s


def two(x: float) -> str:
    q = Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    s = f"{q:.2f}"
    if x < 0 and not s.startswith("-"):
        s = "-" + s
    return s


def test_number_text_and_rounding_cases(spark):
    values = [21.5, 63.0, -0.25, 0.0, 0.125, -0.125, 1.005, 2.675, -0.001, 1e-05, 123456789.0, 7.1,
              9.260135706570702e-13, -4.661495793413354e-08, 1e10, 12345678901234.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", number_text(F.col("x")).alias("t"), two_decimals(F.col("x")).alias("d")).collect()
    for r in got:
        assert r["t"] == shortest(r["x"]), r
        if abs(r["x"]) < 1e6:
            assert r["d"] == two(r["x"]), r
    named = {r["x"]: r["d"] for r in got}
    assert (named[0.125], named[-0.125], named[1.005], named[2.675], named[-0.001]) == (
        "0.13", "-0.13", "1.00", "2.67", "-0.00")


def test_zero_is_missing_reproduces_the_widget(spark):
    df = spark.createDataFrame([(1, 0.0, 55.0), (2, None, 0.0)], "id long, temperature double, humidity double")
    from climaflow.operators.reports import weather_labels

    rows = {r["id"]: r for r in weather_labels(df, zero_is_missing=True).collect()}
    assert (rows[1]["temperature_label"], rows[1]["humidity_label"]) == ("N/A", "55%")
    plain = {r["id"]: r for r in weather_labels(df).collect()}
    assert plain[1]["temperature_label"] == "0 °C" and plain[2]["humidity_label"] == "0%"
