"""Order-dependent operators, including a group holding most rows."""

from pyspark.sql import functions as F

from climaflow.operators.ordering import first_per_key, latest_per_key, number_rows


def rows_with_hot_key(spark, n=3000):
    # Made-up rows: one city holds two thirds of them; some keys and times are NULL.
    data = []
    for i in range(n):
        city = "Hot" if i % 3 else (None if i % 7 == 0 else f"c{i % 11}")
        ts = None if i % 13 == 0 else (i * 7919) % 500
        data.append((i + 1, city, float(i), ts))
    return spark.createDataFrame(data, "id long, city string, temperature double, timestamp long"), data


def test_number_rows_within_groups_matches_sorting(spark):
    df, data = rows_with_hot_key(spark)
    got = {r["id"]: r["pos"] for r in number_rows(
        df, [F.col("timestamp").desc_nulls_last(), F.col("id").asc()], within=["city"]).collect()}
    groups = {}
    for row in data:
        groups.setdefault(row[1], []).append(row)
    for city, rows in groups.items():
        rows.sort(key=lambda r: (r[3] is None, -(r[3] or 0), r[0]))
        for pos, r in enumerate(rows, start=1):
            assert got[r[0]] == pos, (city, r)


def test_number_rows_without_groups_is_gap_free(spark):
    df, data = rows_with_hot_key(spark)
    got = number_rows(df.repartition(5), [F.col("id").asc()], name="rank").collect()
    assert sorted((r["id"], r["rank"]) for r in got) == [(i, i) for i in range(1, len(data) + 1)]


def test_first_and_latest_per_key(spark):
    df, data = rows_with_hot_key(spark)
    firsts = {r["id"] for r in first_per_key(df, ["city", "timestamp"], ["id"]).collect()}
    seen, want = set(), set()
    for r in data:
        key = (r[1], r[3])
        if r[1] is None or r[3] is None:
            want.add(r[0])
        elif key not in seen:
            seen.add(key)
            want.add(r[0])
    assert firsts == want
    latest = {r["city"]: r["id"] for r in latest_per_key(df, ["city"]).collect()}
    for city in {r[1] for r in data if r[1] is not None}:
        rows = sorted((r for r in data if r[1] == city), key=lambda r: (r[3] is None, -(r[3] or 0), r[0]))
        assert latest[city] == rows[0][0]
