"""Iterative jobs against plain Python versions on small inputs."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from strata.operators.iterative import (
    Materializer, connected_components, pagerank, replay_ratings)
from strata.operators.poisson import poisson_strengths


def _elo(matches):
    rating, played = {}, {}
    for _, home, away, _, s in sorted(matches, key=lambda m: (m[3], m[0])):
        rh, ra = rating.get(home, 1500.0), rating.get(away, 1500.0)
        e = 1.0 / (1.0 + 10 ** ((ra - rh) / 400.0))
        rating[home], rating[away] = rh + 20 * (s - e), ra - 20 * (s - e)
        for t in (home, away):
            played[t] = played.get(t, 0) + 1
    return rating, played


def test_replay_equals_one_by_one(spark):
    rnd = random.Random(7)
    matches = []
    for i in range(40):
        home, away = rnd.sample(range(1, 8), 2)
        matches.append((i, home, away, rnd.randint(0, 15), rnd.choice([1.0, 0.5, 0.0])))
    df = spark.createDataFrame(matches, "match_id long, home long, away long, order long, "
                                        "score double")
    got = {r.team: (r.rating, r.matches) for r in replay_ratings(df).collect()}
    rating, played = _elo(matches)
    assert set(got) == set(rating)
    for team, (r, n) in got.items():
        assert r == pytest.approx(rating[team], abs=1e-9)
        assert n == played[team]


def test_components_take_the_smallest_id(spark):
    edges = [(1, 2), (2, 3), (5, 4), (7, 7)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "src long, dst long"),
        nodes=spark.createDataFrame([(9,), (7,)], "id long")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 7: 7, 9: 9}


def _pagerank(edges, d=0.85, rounds=500):
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    out = {}
    for s, _, w in edges:
        out[s] = out.get(s, 0.0) + w
    r = {v: 1 / len(nodes) for v in nodes}
    for _ in range(rounds):
        dangling = sum(r[v] for v in nodes if v not in out)
        new = {v: (1 - d) / len(nodes) + d * dangling / len(nodes) for v in nodes}
        for s, t, w in edges:
            new[t] += d * r[s] * w / out[s]
        r = new
    return r


def test_pagerank_matches_power_iteration(spark):
    edges = [(1, 2, 1.0), (2, 1, 0.5), (1, 2, 0.5), (3, 1, 1.0), (4, 3, 1.0), (2, 5, 1.0)]
    got = {r.node: r.score for r in pagerank(
        spark.createDataFrame(edges, "src long, dst long, weight double")).collect()}
    expected = _pagerank(edges)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for v, score in expected.items():
        assert got[v] == pytest.approx(score, rel=1e-6)


def _penalised_gradient(matches, fit, penalty):
    """Gradient of the penalised Poisson log-likelihood, match by match."""
    mu, adv = next(iter(fit.values()))[2:]
    g = {"mu": 0.0, "home": 0.0}
    for t, (att, dfn, _, _) in fit.items():
        g[("att", t)] = -2 * penalty * att
        g[("def", t)] = -2 * penalty * dfn
    for h, a, hg, ag in matches:
        if None in (h, a, hg, ag):
            continue
        rh = hg - math.exp(mu + adv + fit[h][0] - fit[a][1])
        ra = ag - math.exp(mu + fit[a][0] - fit[h][1])
        g["mu"] += rh + ra
        g["home"] += rh
        g[("att", h)] += rh
        g[("def", a)] -= rh
        g[("att", a)] += ra
        g[("def", h)] -= ra
    return g


def test_poisson_strengths_reach_the_optimum(spark):
    # Invented results: a repeated pairing, a team meeting itself, and rows
    # with a missing team or score that the fit must ignore.
    matches = [(1, 2, 3, 1), (1, 2, 2, 2), (2, 3, 0, 1), (3, 1, 4, 0), (3, 4, 1, 1),
               (4, 1, 0, 2), (4, 2, 5, 3), (2, 4, 0, 0), (4, 4, 1, 2),
               (None, 1, 2, 0), (2, None, 1, 1), (1, 3, None, 2), (3, 2, 1, None)]
    df = spark.createDataFrame(matches, "home bigint, away bigint, home_goals int, away_goals int")
    fit = {r.team: (r.attack, r.defence, r.mu, r.home)
           for r in poisson_strengths(df, penalty=0.01).collect()}
    assert set(fit) == {1, 2, 3, 4}
    assert len({v[2:] for v in fit.values()}) == 1
    for value in _penalised_gradient(matches, fit, 0.01).values():
        assert value == pytest.approx(0.0, abs=1e-7)


def test_poisson_strengths_of_an_empty_input(spark):
    df = spark.createDataFrame([], "home bigint, away bigint, home_goals int, away_goals int")
    assert poisson_strengths(df).count() == 0


def test_poisson_steps_fetch_one_number_per_parameter(spark, monkeypatch):
    teams, fetched = 24, []
    # Invented results: every team meets every other one at home.
    matches = spark.createDataFrame([(h, a, (h + a) % 4, (h * a) % 3) for h in range(teams) for a in range(teams) if h != a],
                                    "home long, away long, home_goals int, away_goals int")

    def counted(fetch):
        def run(df):
            result = fetch(df)
            fetched.append(len(result))
            return result
        return run

    for name in ("collect", "toArrow"):
        monkeypatch.setattr(type(matches), name, counted(getattr(type(matches), name)))
    poisson_strengths(matches)
    # Only the table of who met whom is longer than the parameters, and it comes once.
    assert [n for n in fetched if n > 2 * teams + 3] == [teams * (teams - 1)]


def test_each_state_is_computed_once_and_scratch_is_removed(spark):
    keep = Materializer(spark, "cleanup_check")
    calls = spark.sparkContext.accumulator(0)

    def add_one(x):
        calls.add(1)
        return x + 1

    update = F.udf(add_one, "long").asNondeterministic()
    state, seen = keep.step(spark.range(10).toDF("x")), []
    for _ in range(5):
        state = keep.step(state.select(update("x").alias("x")))
        assert state.agg(F.sum("x")).first()[0] > 0
        seen.append(calls.value)
    assert seen == [10, 20, 30, 40, 50]
    assert len(os.listdir(keep.root)) == 1
    result = keep.finish(state)
    assert not os.path.exists(keep.root)
    assert sorted(r.x for r in result.collect()) == list(range(5, 15))


def test_components_of_a_long_path(spark):
    order = random.Random(3).sample(range(1200), 1200)
    edges = list(zip(order, order[1:]))
    got = connected_components(spark.createDataFrame(edges, "src long, dst long"))
    assert got.count() == 1200 and got.where("component <> 0").count() == 0


def test_unfinished_iterations_fail(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 0.5), (3, 2, 0.5)], "src long, dst long, weight double")
    with pytest.raises(RuntimeError, match="did not converge"):
        pagerank(edges, max_iterations=2)
    matches = spark.createDataFrame([(1, 2, 3, 1), (2, 1, 0, 2)], "home long, away long, home_goals int, away_goals int")
    with pytest.raises(RuntimeError, match="did not converge"):
        poisson_strengths(matches, max_iter=1)
