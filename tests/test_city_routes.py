"""The three lookups for one city against plain Python filters."""

import pyarrow.parquet as pq

from climaflow.plans.lookups import one_city_lookups
from tests.conftest import data_dir


def rows_of(name):
    return pq.read_table(f"{data_dir('sf0.01')}/{name}.parquet").to_pylist()


def test_one_city_lookups(spark):
    city, station = next((r["city"], r["station"]) for r in rows_of("city_aliases") if r["city"] == "Valdoria")
    got = one_city_lookups(spark, data_dir("sf0.01"), city).collect()
    routes = {name: [r for r in got if r["lookup"] == name] for name in ("weather", "history", "air_quality")}

    weather = [r for r in rows_of("weather_readings") if r["city"] == city]
    history = sorted(routes["history"], key=lambda r: r["pos"])
    assert weather and [r["pos"] for r in history] == list(range(1, len(weather) + 1))
    assert sorted(r["id"] for r in history) == sorted(r["id"] for r in weather)
    times = [r["timestamp"] for r in history if r["timestamp"] is not None]
    assert times == sorted(times, reverse=True)
    assert [r["id"] for r in routes["weather"]] == [history[0]["id"]]

    air = [r for r in rows_of("air_readings") if r["city"] == station]
    assert air and sorted((r["id"], r["aqi"]) for r in routes["air_quality"]) == sorted((r["id"], r["aqi"]) for r in air)


def test_unknown_city(spark):
    for city in ("nowhere", None):
        assert one_city_lookups(spark, data_dir("sf0.01"), city).count() == 0
