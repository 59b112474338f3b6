"""Jobs that relate the feeds, against row-by-row Python statements."""

import collections
import datetime as dt
import math
import random
import re

import pyarrow.parquet as pq
import pytest

from climaflow.operators.nearest import nearest_places
from climaflow.operators.timeline import episodes_above, with_latest_before
from tests import bruteforce as B
from tests.compare import assert_same_rows
from tests.conftest import data_dir

SCALES = ["sf0.001", "odd"]
EPOCH = dt.datetime(1970, 1, 1)


def rows_of(scale, name):
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()


def arrivals(scale, topic):
    """Each record's value once, in arrival order."""
    once = {(r["record_ts"], r["partition"], r["offset"]): r["value"] for r in rows_of(scale, "topic_log") if r["topic"] == topic}
    return [once[k] for k in sorted(once)]


def accepted(scale, topic, check):
    """(checked row, parsed message) of accepted messages with city and time, in arrival order."""
    found = [(check(v), v) for v in arrivals(scale, topic)]
    return [(row, B.decode(v)[1]) for row, v in found if row is not None and row[0] is not None and row[-1] is not None]


def offset_of(text):
    if not isinstance(text, str) or not re.fullmatch(r"[+-][0-9]{2}:[0-9]{2}", text):
        return None
    return (-1 if text[0] == "-" else 1) * (int(text[1:3]) * 3600 + int(text[4:]) * 60)


def test_latest_event_is_carried_over_empty_blocks(spark):
    draw = random.Random(1)
    events = {(p, draw.randrange(200)): draw.choice([None, 1.0, 2.0]) for p in "ab" for _ in range(8)}
    rows = [(p, draw.randrange(-20, 220), i) for i, p in enumerate("abc" * 40)]
    got = with_latest_before(spark.createDataFrame(rows, "place string, time long, i int"),
                             spark.createDataFrame([(*k, v) for k, v in events.items()], "place string, time long, v double"),
                             "place", "time", ["v"], block_seconds=7)
    want = []
    for place, time, i in rows:
        at = max((t for p, t in events if p == place and t <= time), default=None)
        want.append((place, time, i, events.get((place, at))))
    assert_same_rows(got.collect(), want)


@pytest.mark.parametrize("block", [3, 10, 1000])
def test_episodes_do_not_depend_on_blocks(spark, block):
    draw = random.Random(2)
    values = {(c, t): float(draw.choice([50, 120, 130, 140])) for c in "ab" for t in draw.sample(range(-50, 250), 120)}
    want, last = [], None
    for (city, time), value in sorted(values.items()):
        if value <= 100:
            last = None
        elif last and last[0] == city and time - last[2] <= 4:
            last[2:] = [time, last[3] + 1, max(last[4], value)]
        else:
            last = [city, time, time, 1, value]
            want.append(last)
    rows = spark.createDataFrame([(*k, v) for k, v in values.items()], "city string, timestamp long, aqi double")
    assert_same_rows(episodes_above(rows, "aqi", 100, 4, block).collect(), want)


def kilometres(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    chord = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return round(2 * 6371 * math.asin(min(1, math.sqrt(chord))), 3)


@pytest.mark.parametrize("others", [0, 2, 300])
def test_nearest_places(spark, others):
    draw = random.Random(others)
    near = [(f"n{i}", draw.gauss(89, 0.5) if i % 2 else draw.uniform(-90, 90), draw.choice([-180.0, 179.99, draw.uniform(-180, 180)]))
            for i in range(others)]
    near = [(n, min(lat, 90.0), lon) for n, lat, lon in near] + [(f"copy of {n}", lat, lon) for n, lat, lon in near[:5]]
    places = [(f"p{i}", draw.uniform(-90, 90), draw.uniform(-180, 180)) for i in range(60)] + [("pole", 90.0, 0.0), ("line", 10.0, 180.0)]
    columns = "name string, lat double, lon double"
    got = nearest_places(spark.createDataFrame(places, columns), spark.createDataFrame(near, columns), 3).collect()
    want = []
    for name, *at in places:
        ranked = sorted((kilometres(at, other), n) for n, *other in near)[:3]
        want += [(name, i, n, km) for i, (km, n) in enumerate(ranked, 1)]
    assert_same_rows(got, want)


def located(scale):
    """Coordinates of weather cities and of air stations."""
    def valid(lat, lon):
        return B.kind(lat) == B.kind(lon) == "number" and abs(lat) <= 90 and abs(lon) <= 180

    cities, stations = {}, {}
    for r in sorted(rows_of(scale, "weather_responses"), key=lambda r: r["seq"]):
        row = B.weather_response(r["status_code"], r["body"])[1]
        if row and row[0] is not None:
            at = [B.get(B.decode(r["body"])[1], f"coord.{k}") for k in ("lat", "lon")]
            if valid(*at):
                cities[row[0]] = at
    for r in sorted(rows_of(scale, "air_responses"), key=lambda r: r["seq"]):
        if B.air_response(r["status_code"], r["body"])[0] is None:
            data = B.get(B.decode(r["body"])[1], "data")
            name, geo = B.get(data, "city.name"), B.get(data, "city.geo")
            if isinstance(name, str) and isinstance(geo, list) and len(geo) >= 2 and valid(*geo[:2]):
                stations[name] = geo[:2]
    return cities, stations


def hourly_means(scale):
    found = collections.defaultdict(list)
    for feed, topic, flatten in (("weather", "weather-data", B.flatten_weather), ("air", "air-quality-data", B.flatten_air)):
        for value in arrivals(scale, topic):
            city, measure, *_, time = flatten(value)
            time = str(int(time[1])) if isinstance(time, tuple) else time  # a number's JSON text
            if feed == "weather" and re.fullmatch(r"[0-9]+", time or ""):
                at = int(time)
            elif feed == "air" and re.fullmatch(r"[0-9]{4}(-[0-9]{2}){2}T[0-9]{2}(:[0-9]{2}){2}[+-][0-9]{2}:[0-9]{2}", time or ""):
                at = int(dt.datetime.fromisoformat(time).timestamp())
            else:
                continue
            found[feed, EPOCH + dt.timedelta(hours=at // 3600), city].append(measure)
    told = {k: [m for m in v if m is not None] for k, v in found.items()}
    return [(*k, sum(v) / len(v) if v else None) for k, v in told.items()]
