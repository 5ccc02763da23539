"""Nearest embeddings against a comparison of all pairs; the vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from millrace.operators import embeddings

SCHEMA = "vec_id long, embedding array<float>, label int"


def exact(rows: list[tuple], k: int) -> dict[int, list[tuple[float, int]]]:
    usable = {i: np.array(v, float) for i, v, _ in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and np.any(v)}
    found = {}
    for i, a in usable.items():
        near = [
            (-1.0 if np.array_equal(a, b) else -round(float(a @ b / np.linalg.norm(a) / np.linalg.norm(b)), 9), j)
            for j, b in usable.items() if j != i and len(a) == len(b)
        ]
        found[i] = sorted(near)[:k]
    return found


def test_small_tables_give_all_true_neighbours(spark):
    rng = np.random.default_rng(4)
    common = [1.0, 2.0, 3.0]
    rows = [(i, rng.normal(size=3).astype(np.float32).tolist(), 0) for i in range(60)]
    rows += [(100 + i, common, 0) for i in range(40)] + [(200 + i, [1.0 + i, 1.0], 1) for i in range(4)]
    rows += [(300, None, 0), (301, [], 0), (302, [0.0, 0.0, 0.0], 0), (303, [float("nan"), 1.0, 1.0], 0), (304, [float("inf"), 1.0, 1.0], 0), (305, [1.0, None, 2.0], 0), (306, [9.0], 0)]
    got: dict = {}
    for r in embeddings.nearest_embeddings(spark.createDataFrame(rows, SCHEMA).repartition(3)).orderBy("vec_id", "place").collect():
        got.setdefault(r.vec_id, []).append((-round(r.similarity, 9), r.neighbour_id))
        assert len(got[r.vec_id]) == r.place
    assert got == {i: near for i, near in exact(rows, 10).items() if near}
    assert embeddings.nearest_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("block", [4096, 30])
def test_most_neighbours_are_found_in_many_cells(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "CELL", 60)
    monkeypatch.setattr(embeddings, "BLOCK", block)
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=16).tolist(), 0) for i in range(1500)]
    want = exact(rows, 10)
    found = embeddings.nearest_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    good = [-r.similarity <= want[r.vec_id][-1][0] + 1e-8 for r in found]
    assert len(found) == 15_000 == len({(r.vec_id, r.neighbour_id) for r in found}) and np.mean(good) >= 0.9
