"""Nearest vectors against inner products with all vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveylens.llm import vector_search

DDL = "vec_id BIGINT, embedding ARRAY<FLOAT>, rank STRING"


def brute_force(vectors: dict[int, np.ndarray], count: int) -> dict[int, list[tuple[int, float]]]:
    found = {}
    for q in (i for i in vectors if i % 20 == 0):
        others = [(-float((v * vectors[q]).sum()), i) for i, v in vectors.items() if i != q]
        found[q] = [(i, -score) for score, i in sorted(others)[:count]]
    return found


@pytest.mark.parametrize("blocks", [(16_384, 2_048), (150, 7)])
def test_neighbours_match_all_inner_products(spark, monkeypatch, blocks):
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", blocks[0])
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", blocks[1])
    rng = np.random.default_rng(4)
    table = rng.standard_normal((900, 32)).astype(np.float32) * rng.uniform(0.5, 2, (900, 1)).astype(np.float32)
    table[300:340] = table[0]  # ties
    rows = [(k, [float(x) for x in v], "x") for k, v in enumerate(table)]
    unusable = [(2000, None), (2020, [0.0] * 32), (2040, [None] * 32), (2060, [float("nan")] * 32), (None, [1.0] * 32), (2080, [])]
    frame = spark.createDataFrame(rows + rows[:3] + [(*u, "x") for u in unusable], DDL)
    got: dict[int, list] = {}
    for r in vector_search.nearest_vectors(frame, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    wanted = brute_force({k: v.astype(float) for k, v in enumerate(table)}, 20)
    assert got.keys() == wanted.keys()
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in wanted[q]}) for q in wanted)
    assert hits >= 0.99 * 20 * len(wanted)
    scores = {q: {i: float(table[i].astype(float) @ table[q].astype(float)) for i, _ in got[q]} for q in got}
    assert all(s == pytest.approx(scores[q][i], rel=1e-12, abs=1e-12) for q in got for i, s in got[q])
    assert [i for i, _ in got[0][:20]] == [i for i, _ in wanted[0]]


def test_few_candidates_are_all_returned(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [1.0, 1.0], ""), (2, [-1.0, 0.0], "")], DDL)
    got = vector_search.nearest_vectors(frame, F.col("vec_id") % 20 == 0).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in got] == [(1, 1, 1.0), (2, 2, -1.0)]
    assert vector_search.nearest_vectors(frame.where("vec_id < 0"), F.col("vec_id") % 20 == 0).count() == 0
