"""Jobs checked against Python statements or against jobs already checked."""

import json

import pyarrow.parquet as pq
import pytest

from climaflow.plans.readings import reading_table_scan
from tests.compare import assert_same_rows
from tests.conftest import data_dir

D = "odd"


def records(d):
    once = {}
    for r in pq.read_table(f"{d}/topic_log.parquet").to_pylist():
        once[(r["topic"], r["partition"], r["offset"])] = r
    return once


@pytest.mark.parametrize("ranges", [1, 3, 7])
def test_reading_table_scan_returns_every_row_once(spark, ranges):
    d = data_dir(D)
    stored = pq.read_table(f"{d}/weather_readings.parquet").to_pylist()
    got = reading_table_scan(spark, d, id_ranges=ranges).collect()
    assert_same_rows(got, [tuple(r.values()) for r in stored], f"reading_table_scan/{ranges}")
