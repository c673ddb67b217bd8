"""Hard negatives against SQL that compares every anchor with every row; odd rows are invented."""

import random

import duckdb
import pytest

from strata.llm import hard_negatives


def by_sql(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW embeddings AS SELECT * FROM read_parquet('{folder}/embeddings.parquet/*.parquet')")
    return sorted(con.execute(hard_negatives.HARD_NEGATIVES_SQL).fetchall())


def test_equals_comparison_of_all_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(hard_negatives, "_BLOCK_BYTES", 8 * 5 * 40)
    rng = random.Random(5)
    rows = [(i, [rng.choice([-0.4, 0.01, 0.3, 0.7]) for _ in range(5)], i % 3, "x") for i in range(900)]
    rows += [(1000 + i, [0.3, 0.3, 0.3, 0.3, 0.3], i % 2, "x") for i in range(400)]
    rows += [(2000, [float("nan")] * 5, 1, "x"), (2100, None, 1, "x"), (2200, [0.1, None, 0.1, 0.1, 0.1], 1, "x"),
             (2300, [0.5] * 5, None, "x"), (2400, [0.0] * 5, 1, "x"), (2500, [float("inf")] * 5, 2, "x"), (2600, [0.2] * 5, 8, "x")]
    (spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, score string")
     .repartition(6).write.parquet(f"{tmp_path}/embeddings.parquet"))
    got = hard_negatives.embedding_hard_negatives(spark, str(tmp_path))
    expected = by_sql(tmp_path)
    assert len(expected) > 300
    assert sorted(map(tuple, got.collect())) == expected


def test_repeats_lengths_and_large_values(spark):
    rows = [(0, 1, [2**30, 3]), (0, 1, [2**30, 3]), (1, 1, [2**30]), (2, 2, [2**29, 1, 9]), (3, 2, []), (4, None, [1])]
    got = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, vector array<long>"), "vec_id = 0")
    assert list(map(tuple, got.collect())) == [(0, 1, 1, 2, 2**60, 2**59 + 3)]


@pytest.mark.parametrize("rows", [[], [(0, 1, [1])]])
def test_nothing_to_mine(spark, rows):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, vector array<long>"), "vec_id = 0").isEmpty()
