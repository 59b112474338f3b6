"""Landed offsets and copies, against a plain count."""

import collections
import random

from climaflow.plans.streams import run_offset_ranges
from climaflow.streaming import jobs as S
from climaflow.streaming import offsets
from climaflow.streaming.source import read_log_stream
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def plain_ranges(records):
    landed = collections.Counter(records)
    out = []
    for topic, partition, offset in sorted(landed):
        again = landed[topic, partition, offset] - 1
        if out and out[-1][:2] == [topic, partition] and out[-1][3] == offset - 1:
            out[-1][3:] = [offset, out[-1][4] + again]
        else:
            out.append([topic, partition, offset, offset, again])
    return out


def test_ranges_over_blocks_and_restarts(spark, tmp_path):
    rng = random.Random(1)
    block = offsets.BLOCK
    records = [("a", p, o) for p in (0, 1) for start in (block - 40, 2 * block - 10, 3 * block) for o in range(start, start + 50)
               if rng.random() < 0.9]
    records += [("a", 2, o) for o in range(block - 5, 2 * block + 5)] + [("b", 0, 7), ("b", 0, 8)]
    records += rng.sample(records, 300) * 2
    rng.shuffle(records)
    landing, run = str(tmp_path / "landing"), str(tmp_path / "run")
    for third in range(3):
        part = spark.createDataFrame(records[third::3], "topic string, partition int, offset long")
        part.selectExpr("*", "timestamp_seconds(0) record_ts", "binary(null) key", "binary(null) value").repartition(2).write.mode(
            "append").parquet(landing)
        run_offset_ranges(read_log_stream(spark, landing, files_per_trigger=1), run)
    assert_same_rows(offsets.offset_ranges(spark, f"{run}/changes").collect(), plain_ranges(records))
    rows = offsets.first_copies(read_log_stream(spark, landing, files_per_trigger=1))
    S.await_all([S.start_append(rows, f"{run}/once", f"{run}/once-state")])
    assert_same_rows(spark.read.parquet(f"{run}/once").select("topic", "partition", "offset").collect(), set(records))


def test_messages_are_decoded_before_they_are_shuffled(spark, capsys):
    from climaflow.plans.streams import log_stream
    from climaflow.schemas import AIR

    S.running_means(log_stream(spark, data_dir("odd"), topic=AIR.topic), AIR).explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line or "FlatMapGroupsInPandasWithState" in line]
    assert shuffles and not any("value#" in line for line in shuffles)
