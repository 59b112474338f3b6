"""Next-day forecasts and estimates from nearby stations, against plain versions."""

import collections
import datetime as dt
import math
import random

import pytest

from climaflow.operators.forecasts import nearby_estimates, next_day_forecasts
from climaflow.operators.nearest import nearest_places
from tests.test_analysis import EPOCH, kilometres, rows_of

DAY = dt.timedelta(days=1)
DAILY = "date date, city string, value double"


def daily_aqi(scale):
    found = collections.defaultdict(list)
    for r in rows_of(scale, "air_readings"):
        if None not in (r["city"], r["timestamp"], r["aqi"]):
            found[(EPOCH + dt.timedelta(seconds=r["timestamp"])).date(), r["city"]].append(r["aqi"])
    return {k: sum(v) / len(v) for k, v in found.items()}


def plain_forecasts(daily, days=14):
    last = max(date for date, _ in daily)
    by_city = collections.defaultdict(list)
    for (date, city), value in sorted(daily.items()):
        by_city[city].append((date, value))
    told = []
    for city, values in by_city.items():
        for i, (date, value) in enumerate([*values, (last + DAY, None)]):
            if i:
                told.append((date, city, sum(v for _, v in values[:i]) / i, values[i - 1][1], value))
    for date, city, usual, latest, value in told:
        if date > last - days * DAY:
            past = [(v - u, x - u) for d, _, u, x, v in told if d < date]
            squares = sum(x * x for _, x in past)
            share = min(1, max(0, sum(y * x for y, x in past) / squares)) if squares else 0
            yield date, city, usual + share * (latest - usual), value


def plain_estimates(places, stations, daily, n=3):
    by_date = collections.defaultdict(dict)
    for (date, station), value in daily.items():
        if station in stations:
            by_date[date][station] = value
    for date, values in by_date.items():
        for name, at in places.items():
            taken = sorted((kilometres(at, stations[s]), s) for s in values)[:n]
            here = [values[s] for km, s in taken if km == 0]
            weights = [1 / km**2 for km, _ in taken if km]
            mean = sum(here) / len(here) if here else sum(w * values[s] for w, (_, s) in zip(weights, taken)) / sum(weights)
            yield date, name, mean, taken[0][0]


def assert_close_rows(got, want):
    got, want = ({tuple(r)[:2]: tuple(r)[2:] for r in rows} for rows in (got, want))
    assert want and got.keys() == want.keys()
    for key, row in want.items():
        assert all(a is b is None or math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6) for a, b in zip(got[key], row)), (key, got[key], row)


def test_forecasts_follow_drifting_values_and_ignore_later_ones(spark):
    draw, start = random.Random(1), dt.date(2025, 1, 1)
    daily = {}
    for city in "abcdef":
        value = 100.0
        for i in range(60):
            value += draw.gauss(2, 5)
            daily[start + i * DAY, city] = value
    daily[start, "infinite"], daily[start, "once"] = math.inf, 5.0
    daily[start + 59 * DAY, "infinite"] = math.nan

    def forecasts(rows):
        return next_day_forecasts(spark.createDataFrame([(*k, v) for k, v in rows.items()], DAILY)).collect()

    got = {tuple(r)[:2]: r["predicted"] for r in forecasts(daily)}
    assert all(map(math.isfinite, got.values()))
    assert got[start + 60 * DAY, "once"] == 5 and got[start + 60 * DAY, "infinite"] == 0
    tomorrow = start + 60 * DAY
    assert all(abs(got[tomorrow, city] - daily[tomorrow - DAY, city]) < 20 for city in "abcdef")

    day = start + 55 * DAY
    changed = {k: -v if k[0] >= day else v for k, v in daily.items()}
    after = {tuple(r)[:2]: r["predicted"] for r in forecasts(changed)}
    assert all(math.isclose(got[k], after[k]) for k in got if k[0] <= day)


def test_no_values_give_no_forecasts_or_estimates(spark):
    none = spark.createDataFrame([], DAILY)
    places = spark.createDataFrame([("a", 1.0, 2.0)], "name string, lat double, lon double")
    assert next_day_forecasts(none).collect() == []
    assert nearby_estimates(places, places, none).collect() == []


@pytest.mark.parametrize("near", [3, 8])
def test_nearby_estimates(spark, near):
    draw, start = random.Random(near), dt.date(2025, 1, 1)

    def at():
        return draw.choice([10.0, 90.0, draw.uniform(-90, 90)]), draw.choice([20.0, 180.0, draw.uniform(-180, 180)])

    stations = {f"s{i}": at() for i in range(40)}
    places = {f"p{i}": at() for i in range(30)}
    daily = {(start + i * DAY, s): draw.uniform(0, 200) for i in range(12) for s in stations if draw.random() < i / 12}
    daily[start, "s1"], daily[start, "elsewhere"] = 7.0, 9.0

    def table(named):
        return spark.createDataFrame([(k, *v) for k, v in named.items()], "name string, lat double, lon double")

    rows = [(*k, v) for k, v in daily.items()] + [(None, "s1", 1.0), (start, None, 1.0), (start, "s2", None)]
    got = nearby_estimates(table(places), table(stations), spark.createDataFrame(rows, DAILY), near=near).collect()
    assert_close_rows(got, plain_estimates(places, stations, daily))


def test_only_dates_with_too_few_stations_nearby_are_searched(spark, monkeypatch):
    start, searched = dt.date(2025, 1, 1), []

    def nearest(places, others, n, within=()):
        if within:
            searched.extend(map(tuple, others.select("date", "name").collect()))
        return nearest_places(places, others, n, within)

    monkeypatch.setattr("climaflow.operators.forecasts.nearest_places", nearest)
    stations = {f"s{i}": (10.0, float(i)) for i in range(12)}
    daily = {(start + i * DAY, s): float(i) for i in range(5) for s in stations} | {(start + 5 * DAY, "s11"): 3.0, (start + 5 * DAY, "s10"): 4.0}
    table = spark.createDataFrame([(k, *v) for k, v in stations.items()], "name string, lat double, lon double")
    got = nearby_estimates(table, table, spark.createDataFrame([(*k, v) for k, v in daily.items()], DAILY), near=4).collect()
    assert_close_rows(got, plain_estimates(stations, stations, daily))
    assert sorted(searched) == [(start + 5 * DAY, "s10"), (start + 5 * DAY, "s11")]
