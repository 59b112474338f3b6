"""Statistics per place, against plain versions over the same rows."""

import collections
import datetime as dt
import itertools
import math
import random
import re
import statistics
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from climaflow.operators.nearest import nearest_distances
from climaflow.operators.similar_names import similar_names
from climaflow.operators.statistics import lagged_correlations, regression, time_weighted_means
from tests.compare import assert_same_rows
from tests.test_analysis import EPOCH, kilometres

SCALES = ["sf0.001", "odd"]
FEEDS = {"weather": ["temperature", "humidity"], "air": ["aqi", "pm25", "pm10"]}


def day(timestamp):
    return (EPOCH + dt.timedelta(days=timestamp // 86_400)).date()


def plain_time_weighted(readings, max_hold):
    """(date, city, mean, seconds) from {(city, time): value}, second by second of each hold."""
    held = collections.defaultdict(collections.Counter)
    by_city = collections.defaultdict(list)
    for (city, time), value in readings.items():
        by_city[city].append((time, value))
    for city, rows in by_city.items():
        rows.sort()
        for (time, value), (after, _) in zip(rows, rows[1:]):
            end = min(after, time + max_hold)
            while time < end:
                midnight = min(end, (time // 86_400 + 1) * 86_400)
                held[day(time), city][value] += midnight - time
                time = midnight
    return [(*k, sum(v * s for v, s in c.items()) / c.total(), c.total()) for k, c in held.items()]


@pytest.mark.parametrize("max_hold", [3_600, 86_400, 200_000])
def test_holds_of_any_length(spark, max_hold):
    draw = random.Random(max_hold)
    values = {(c, draw.randrange(-900_000, 900_000)): float(draw.randrange(9)) for c in "abc" for _ in range(60)}
    rows = spark.createDataFrame([(*k, v) for k, v in values.items()], "city string, timestamp long, value double")
    assert_same_rows(time_weighted_means(rows, "value", max_hold).collect(), plain_time_weighted(values, max_hold))


def least_squares(rows):
    x = np.array([[1, t, h] for t, h, _ in rows], float)
    y = np.array([a for *_, a in rows], float)
    found, _, rank, _ = np.linalg.lstsq(x, y, rcond=1e-9)
    total = ((y - y.mean()) ** 2).sum()
    r2 = 1 - ((y - x @ found) ** 2).sum() / total if total else None
    return [*(found if rank == 3 else [None] * 3), r2]


def assert_close(got, want):
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)), (got, want)


def test_regression_without_one_answer(spark):
    """Constant variables, one that follows from the other, and a constant target."""
    draw = random.Random(3)
    cases = {"free": lambda i: (i * 0.1, draw.random(), i + draw.random()), "constant": lambda i: (i * 0.1, 50.1, draw.random()),
             "line": lambda i: (i * 0.1, 3 - i * 0.7, draw.random()), "same": lambda i: (0.1, 0.3, draw.random()),
             "flat": lambda i: (i * 0.1, draw.random(), 7.7)}
    rows = [(name, *map(float, make(i))) for name, make in cases.items() for i in range(40)]
    table = spark.createDataFrame(rows, "place string, t double, h double, a double").repartition(4)
    got = {r["place"]: tuple(r)[2:] for r in regression(table, "place", "a", "t", "h", 30).collect()}
    for name in cases:
        assert_close(got[name], least_squares([r[1:] for r in rows if r[0] == name]))


def edits(a, b):
    line = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, line[0] = line[:], i
        for j, y in enumerate(b, 1):
            line[j] = min(previous[j] + 1, line[j - 1] + 1, previous[j - 1] + (x != y))
    return line[-1]


def test_similar_names(spark):
    draw = random.Random(4)
    names = ["".join(draw.choices("abcé", k=draw.randint(0, 18))) for _ in range(120)]

    def misspelt(name):
        letters = list(name)
        for _ in range(draw.randint(0, 4)):
            at = draw.randint(0, len(letters))
            letters[at:at + draw.randint(0, 1)] = draw.choices("abcé", k=draw.randint(0, 1))
        return "".join(letters)

    others = [(f"o{i}", misspelt(draw.choice(names))) for i in range(200)]
    got = similar_names(spark.createDataFrame([(f"n{i}", n) for i, n in enumerate(names)], "id string, text string"),
                        spark.createDataFrame(others, "id string, text string")).collect()
    want = [(f"n{i}", o, edits(n, t)) for i, n in enumerate(names) for o, t in others if n and t and 5 * edits(n, t) <= len(n)]
    assert any(w[2] > 1 for w in want)
    assert_same_rows(got, want)


def plain_neighbours(places, n=3):
    for name, at in places.items():
        apart = {other: kilometres(at, where) for other, where in places.items()}
        near = sorted({d for d in apart.values() if d > 0})[:n]
        yield from ((name, other) for other, d in apart.items() if d in near)


def test_nearest_distances(spark):
    draw = random.Random(6)
    places = {f"p{i}": (draw.choice([10.0, draw.uniform(-90, 90)]), draw.choice([20.0, 20.5, draw.uniform(-180, 180)])) for i in range(90)}
    rows = spark.createDataFrame([(k, *v) for k, v in places.items()], "name string, lat double, lon double")
    assert_same_rows(nearest_distances(rows, 3).collect(), plain_neighbours(places))
    assert_same_rows(nearest_distances(rows.limit(1), 3).collect(), [])


def test_pieces_of_many_names_are_dealt_out_by_the_number_of_names(spark, capsys):
    others = spark.range(1600).select("id", F.concat(F.lit("station number "), F.col("id").cast("string")).alias("text"))
    found = similar_names(spark.createDataFrame([(1, "stationnumber 1234")], "id long, text string"), others)
    assert {(r["other"], r["edits"]) for r in found.where("edits = 1").collect()} == {(1234, 1)}
    capsys.readouterr()
    found.explain()
    assert re.search(r"hashpartitioning\(id#\d+L?, 4\), REPARTITION_BY_NUM", capsys.readouterr().out)


def test_sums_of_many_pairs_are_dealt_out_by_neighbour(spark, capsys):
    hourly = spark.range(50_000).selectExpr("id % 500 AS station", "id div 500 AS hour", "CAST(id div 500 AS double) AS value")
    pairs = spark.range(500).selectExpr("id AS station", "(id + 1) % 500 AS neighbour")
    found = lagged_correlations(hourly, pairs, range(-1, 2))
    rows = found.groupBy("lag_hours", "hours", F.round("correlation", 6)).count().collect()
    assert sorted(map(tuple, rows)) == [(-1, 99, 1.0, 500), (0, 100, 1.0, 500), (1, 99, 1.0, 500)]
    capsys.readouterr()
    found.explain()
    assert re.search(r"hashpartitioning\(neighbour#\d+L?, 3\), REPARTITION_BY_NUM", capsys.readouterr().out)
