"""Nearest codes against all distances, on random invented vectors."""
import random

import pytest

from strata.llm import binary_search


@pytest.mark.parametrize("dimensions, rows", [(20, 300), (48, 60), (16, 5)])
def test_neighbours_equal_brute_force(spark, dimensions, rows):
    rng = random.Random(dimensions)
    centres = [[rng.gauss(0, 1) for _ in range(dimensions)] for _ in range(5)]
    data = [(i, [c + rng.gauss(0, 0.4) for c in rng.choice(centres)]) for i in range(rows)]
    table = spark.createDataFrame([*data, (9000, None), (None, data[0][1]), (9001, []), data[0]], "vec_id long, embedding array<float>")
    codes = binary_search.sign_codes(table)
    got = {}
    for r in binary_search.nearest_codes(codes.where("vec_id % 20 = 0"), codes).orderBy("vec_id", "rank").collect():
        got.setdefault(r.vec_id, []).append((r.distance, r.neighbour))
    for i, v in data[::20]:
        far = sorted((sum((a > 0) != (b > 0) for a, b in zip(v, w)), j) for j, w in data if j != i)
        assert got[i] == far[:10]
    assert binary_search.nearest_codes(codes.limit(0), codes).count() == 0
