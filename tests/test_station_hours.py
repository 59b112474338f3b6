"""Mean air quality by station and hour against a plain Python version."""

import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from climaflow.plans.quality import station_hour_profile
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_station_hour_profile(spark, scale):
    readings = defaultdict(list)
    for r in pq.read_table(f"{data_dir(scale)}/air_readings.parquet").to_pylist():
        hour = None if r["timestamp"] is None else r["timestamp"] % 86_400 // 3600
        readings[r["city"], hour].append(r["aqi"])
    rows = station_hour_profile(spark, data_dir(scale)).collect()
    got = {(r["city"], r["hour"]): r["avg_aqi"] for r in rows}
    assert len(rows) == len(got) and got.keys() == readings.keys()
    for place, values in readings.items():
        known = [v for v in values if v is not None]
        if known:
            assert math.isclose(got[place], sum(known) / len(known), rel_tol=1e-9)
        else:
            assert got[place] is None
