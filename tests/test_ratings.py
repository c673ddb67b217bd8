"""Rating queries over the sf0.01 match feed: held-out accuracy of the
outcome model and the Elo query against a plain one-by-one replay."""

import json
import math

import pytest
from pyspark.sql import functions as F

from strata.plans.football_gold import match_fact
from strata.plans.football_ratings import (
    TRAIN_BEFORE, _decided, elo_ratings, predict_match_outcomes, team_strength_poisson)

SF = "sf0.01"


def _outcome():
    return (F.when(F.col("full_time_home") > F.col("full_time_away"), 0)
            .when(F.col("full_time_home") == F.col("full_time_away"), 1).otherwise(2))


def test_prediction_beats_training_frequencies(spark, data_dir):
    raw = f"{data_dir}/{SF}"
    fact = _decided(spark, raw)
    counts = {r.y: r["count"] for r in fact.where(F.col("match_ts") < F.lit(TRAIN_BEFORE))
              .select(_outcome().alias("y")).groupBy("y").count().collect()}
    total = sum(counts.values())
    rows = (predict_match_outcomes(spark, raw)
            .join(fact.select("match_id", _outcome().alias("y")), "match_id").collect())
    assert rows
    model = -sum(math.log([r.p_home, r.p_draw, r.p_away][r.y]) for r in rows) / len(rows)
    base = -sum(math.log(counts[r.y] / total) for r in rows) / len(rows)
    assert model < base
    assert all(abs(r.p_home + r.p_draw + r.p_away - 1) < 1e-9 for r in rows)


def test_elo_equals_sequential_replay(spark, data_dir):
    raw = f"{data_dir}/{SF}"
    matches = sorted(_decided(spark, raw).collect(),
                     key=lambda r: (r.match_ts is not None, r.match_ts, r.match_id))
    rating, played = {}, {}
    for m in matches:
        rh, ra = rating.get(m.home_team_id, 1500.0), rating.get(m.away_team_id, 1500.0)
        s = 1.0 if m.full_time_home > m.full_time_away else (
            0.5 if m.full_time_home == m.full_time_away else 0.0)
        delta = 20 * (s - 1 / (1 + 10 ** ((ra - rh) / 400)))
        rating[m.home_team_id], rating[m.away_team_id] = rh + delta, ra - delta
        for t in (m.home_team_id, m.away_team_id):
            played[t] = played.get(t, 0) + 1
    got = {r.team_id: (r.rating, r.matches) for r in elo_ratings(spark, raw).collect()}
    assert set(got) == set(rating)
    for team, (r, n) in got.items():
        assert r == pytest.approx(rating[team], abs=1e-6)
        assert n == played[team]


def test_poisson_strengths_zero_the_gradient_on_the_feed(spark, data_dir):
    raw = f"{data_dir}/{SF}"
    rows = [(r.home_team_id, r.away_team_id, r.full_time_home, r.full_time_away)
            for r in match_fact(spark, raw).collect()]
    fit = {r.team_id: (r.attack, r.defence, r.mu, r.home)
           for r in team_strength_poisson(spark, raw).collect()}
    known = [m for m in rows if None not in m]
    assert set(fit) == {t for m in known for t in m[:2]}
    mu, adv = next(iter(fit.values()))[2:]
    grad_mu = grad_home = 0.0
    grad_att = {t: -0.02 * v[0] for t, v in fit.items()}
    for h, a, hg, ag in known:
        rh = hg - math.exp(mu + adv + fit[h][0] - fit[a][1])
        ra = ag - math.exp(mu + fit[a][0] - fit[h][1])
        grad_mu += rh + ra
        grad_home += rh
        grad_att[h] += rh
        grad_att[a] += ra
    assert grad_mu == pytest.approx(0.0, abs=1e-6)
    assert grad_home == pytest.approx(0.0, abs=1e-6)
    assert max(abs(v) for v in grad_att.values()) < 1e-6


def test_predictions_are_kept_and_read_no_feed_again(spark, tmp_path):
    # Made-up matches of three teams; the last two are played after the cut-off.
    scores = [(2, 0), (1, 1), (0, 1), (3, 1), (2, 2), (0, 2), (1, 0), (1, 1)]
    rows = [("r", "2025-05-31 06:00:00", json.dumps({"match_id": i, "season": 2024, "raw_json": {
        "utcDate": f"2025-0{2 if i < 6 else 4}-1{i}T18:00:00Z", "status": "FINISHED", "homeTeam": {"id": i % 3},
        "awayTeam": {"id": (i + 1) % 3}, "score": {"fullTime": {"home": home, "away": away}}}}))
        for i, (home, away) in enumerate(scores)]
    spark.createDataFrame(rows, "run_id string, execution_date string, data string").write.parquet(
        f"{tmp_path}/football_matches.parquet")
    predicted = predict_match_outcomes(spark, str(tmp_path))
    assert predicted.inputFiles() == []
    assert sorted(r.match_id for r in predicted.collect()) == [6, 7]
