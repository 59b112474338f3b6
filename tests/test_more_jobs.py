"""Remaining jobs against row-by-row Python statements."""

import pyarrow.parquet as pq
from tests.conftest import data_dir


def feed_records(d, topic):
    once = {}
    for r in pq.read_table(f"{d}/topic_log.parquet").to_pylist():
        if r["topic"] == topic:
            once[(r["partition"], r["offset"])] = r
    return once


def test_single_city_lookups_agree_with_all_city_results(spark):
    from climaflow.operators import lookups as L
    from climaflow.plans.common import table

    d = data_dir("odd")
    weather, air = table(spark, d, "weather_readings"), table(spark, d, "air_readings")
    aliases = table(spark, d, "city_aliases")
    for city in ["Valdoria", "valdoria", "Nowhere"]:
        one = L.latest(weather, city).collect()
        every = [r for r in L.latest(weather).collect() if r["city"] == city]
        assert one == every
        hist = sorted(L.history(weather, city).collect())
        assert hist == sorted(r for r in L.history(weather).collect() if r["city"] == city)
        assert sorted(L.air_for_cities(weather, air, aliases, city).collect()) == sorted(
            r for r in L.air_for_cities(weather, air, aliases).collect() if r["requested_city"] == city)
        assert L.first_air_for_cities(weather, air, aliases, city).collect() == [
            r for r in L.first_air_for_cities(weather, air, aliases).collect() if r["requested_city"] == city]


def test_generic_decode_reads_a_schema(spark):
    from climaflow.operators.messages import decode
    from climaflow.schemas import AIR_MESSAGE_TYPE

    # Made-up air messages.
    df = spark.createDataFrame([(1, b'{"city":{"name":"S"},"aqi":57,"extra":1}'), (2, b"{"), (3, None)],
                               "offset long, value binary")
    got = {r["offset"]: r["msg"] for r in decode(df, AIR_MESSAGE_TYPE).collect()}
    assert got[1]["city"]["name"] == "S" and got[1]["aqi"] == 57.0
    assert got[3] is None
