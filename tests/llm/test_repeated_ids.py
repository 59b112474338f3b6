"""Rows that repeat an id or have none are judged one by one."""

import random

import pytest

from climaflow.llm.exact_dedup import drop_equal_texts


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_one_row_of_each_text_stays(spark, keep):
    rng = random.Random(1)
    rows = [(rng.choice([None, *range(12)]), rng.choice([None, "", *"abcdefgh"])) for _ in range(60)]
    rows += [(5, "A"), (5, "B"), (3, "B"), (7, None), (7, ""), (None, "only")]
    best = {}
    for i, text in rows:
        rank = (i is None, i if keep == "smallest" else -(i or 0)) if i is not None else (True, 0)
        best[text or ""] = min(best.get(text or "", (rank, i)), (rank, i), key=lambda b: b[0])
    left = drop_equal_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), keep=keep).collect()
    assert sorted((r["text"] or "", str(r["doc_id"])) for r in left) == sorted((t, str(i)) for t, (_, i) in best.items())
