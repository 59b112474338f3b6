"""The blockwise decomposition behind the latent space of passages."""

import numpy as np
import pytest

from climaflow.llm.decontamination import TERMS, _orthogonal, counted_terms, inverse_frequencies, latent_terms, terms_of


@pytest.mark.parametrize("rows,columns,rank", [(500, 20, 20), (500, 20, 3), (101, 20, 20), (7, 20, 7), (1, 5, 1)])
def test_blocks_give_an_orthogonal_decomposition(rows, columns, rank):
    draw = np.random.default_rng(rows)
    table = (draw.standard_normal((rows, rank)) @ draw.standard_normal((rank, columns))).astype(np.float32)
    directions, triangle = _orthogonal(table, rows=50)
    assert directions.shape[1] == len(triangle) == min(rows, columns)
    assert np.allclose(directions.T @ directions, np.eye(len(triangle)), atol=1e-4)
    assert np.allclose(directions @ triangle, table, atol=1e-3)


def test_every_word_of_every_text_shapes_the_latent_space(spark):
    texts = [f"common words {'filler ' * (i % 90)} tail{i}" for i in range(2500)]
    rows = counted_terms(spark.createDataFrame([(t,) for t in [*texts, None, ""]], "text string"))
    table = np.zeros((len(texts) + 2, TERMS))
    for i, text in enumerate(texts):
        np.add.at(table[i], terms_of([w.encode() for w in text.split()]), 1)
    got = rows.toPandas()
    assert got["texts"].sum() == len(table)
    assert sum(np.frombuffer(n, np.int32).sum() for n in got["n"]) == table.sum()
    assert max(map(len, got["n"])) == 4 * (table > 0).sum(axis=1).max()  # no row holds the terms of several texts
    idf = inverse_frequencies(rows)
    assert np.allclose(idf, np.log((len(table) + 1) / ((table > 0).sum(axis=0) + 1)) + 0.01, atol=1e-5)
    weights = table[:len(texts)] * idf
    weights /= np.linalg.norm(weights, axis=1)[:, None]
    # The strongest direction of the whole table, up to its sign.
    places = latent_terms(rows, idf)[:, 0] / idf
    strongest = np.linalg.eigh(weights @ weights.T)[1][:, -1] @ weights
    assert abs(places @ strongest) / np.linalg.norm(strongest) > 0.999
