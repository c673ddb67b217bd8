"""Attack and defence strengths from a Poisson goals model.

Home goals of a match follow Poisson(exp(mu + home + attack[h] - defence[a]))
and away goals Poisson(exp(mu + attack[a] - defence[h])). The fit maximises
the log-likelihood minus ``penalty * sum(attack**2 + defence**2)``; the
penalty makes the optimum unique, since adding a constant to every attack
and every defence leaves the likelihood unchanged.

The likelihood only depends on, per ordered pair of teams, the number of
matches and the goals each side scored, so the matches are first reduced to
that table: one shuffle of map-side partial sums, whatever the number of
matches or the skew of a pair. The reduced table is written under the
checkpoint directory and read back, so later iterations never recompute the
match input.

Each Newton iteration is then one Spark job over the pair table: it joins
the current parameters, computes each pair's share of the objective and the
gradient, and sums the shares by parameter index. Only those sums, one number
per parameter, come back to the driver, which solves for the Newton step. The
step's matrix follows from the parameters and from how often each pair met,
which the driver reads once before the first step.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.iterative import Materializer


def _pair_table(matches: DataFrame, home: str, away: str, home_goals: str,
                away_goals: str, groups: Sequence[str] = ()) -> DataFrame:
    return matches.groupBy(*groups, F.col(home).alias("h"), F.col(away).alias("a")).agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum(F.col(home_goals).cast("double")).alias("hg"),
        F.sum(F.col(away_goals).cast("double")).alias("ag"))


def _entries(teams: int) -> F.Column:
    """Objective and gradient shares of one pair of teams.

    Entry -1 is the log-likelihood (without the constant factorial terms) and
    entry i the gradient at parameter i. Parameter 0 is mu, 1 home advantage,
    2 + k the attack and 2 + teams + k the defence of the team with index k.
    """
    mu, adv = F.col("mu"), F.col("adv")
    eta_h = mu + adv + F.col("att_h") - F.col("def_a")
    eta_a = mu + F.col("att_a") - F.col("def_h")
    rate_h = F.col("n") * F.exp(eta_h)
    rate_a = F.col("n") * F.exp(eta_a)
    res_h = F.col("hg") - rate_h
    res_a = F.col("ag") - rate_a
    att_h, att_a = F.col("ih") + 2, F.col("ia") + 2
    def_h, def_a = F.col("ih") + 2 + teams, F.col("ia") + 2 + teams
    shares = [(F.lit(-1), F.col("hg") * eta_h - rate_h + F.col("ag") * eta_a - rate_a),
              (F.lit(0), res_h + res_a), (F.lit(1), res_h),
              (att_h, res_h), (def_a, -res_h), (att_a, res_a), (def_h, -res_a)]
    return F.array(*[F.struct(i.cast("int").alias("i"), v.alias("v")) for i, v in shares])


def _information(home: np.ndarray, away: np.ndarray, n: np.ndarray, teams: int) -> Callable:
    """The sparse Fisher information as a function of the parameters, from how often each pair met."""
    # A side's attack meets the other's defence, whoever is at home.
    met, place = np.unique(np.r_[home * teams + away, away * teams + home], return_inverse=True)
    attack, defence = met // teams + 2, met % teams + 2 + teams
    each = np.arange(2, 2 + 2 * teams)

    def at(theta: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at_home = n * np.exp(theta[0] + theta[1] + theta[home + 2] - theta[away + 2 + teams])
        on_road = n * np.exp(theta[0] + theta[away + 2] - theta[home + 2 + teams])
        rate = np.bincount(place, np.r_[at_home, on_road])
        with_mu = np.bincount(attack, rate, 2 + 2 * teams) - np.bincount(defence, rate, 2 + 2 * teams)
        with_home = np.bincount(home + 2, at_home, 2 + 2 * teams) - np.bincount(away + 2 + teams, at_home, 2 + 2 * teams)
        i = np.r_[0, 1, each, 0, 0 * each, 0 * each + 1, attack]
        j = np.r_[0, 1, each, 1, each, each, defence]
        v = np.r_[rate.sum(), at_home.sum(), np.abs(with_mu[2:]), at_home.sum(), with_mu[2:], with_home[2:], -rate]
        off = slice(2 + len(each), None)
        return np.r_[i, j[off]], np.r_[j, i[off]], np.r_[v, v[off]]
    return at


def _solve(info_i: np.ndarray, info_j: np.ndarray, info_v: np.ndarray, grad: np.ndarray
           ) -> np.ndarray:
    """Newton step from the sparse Fisher information, by conjugate gradients
    scaled with its diagonal."""
    size = grad.shape[0]
    on_diagonal = info_i == info_j
    scale = np.bincount(info_i[on_diagonal], weights=info_v[on_diagonal], minlength=size)

    def matvec(x):
        return np.bincount(info_i, weights=info_v * x[info_j], minlength=size)

    x = np.zeros(size)
    r = grad.copy()
    if not r.any():
        return x
    p = r / scale
    rz = r @ p
    for _ in range(100 + 10 * size):
        ap = matvec(p)
        alpha = rz / (p @ ap)
        x += alpha * p
        r -= alpha * ap
        if np.abs(r).max() <= 1e-12 * np.abs(grad).max():
            return x
        z = r / scale
        rz_new = r @ z
        p = z + (rz_new / rz) * p
        rz = rz_new
    raise RuntimeError("the Newton step of the Poisson fit did not converge")


def _maximise(evaluate: Callable, theta: np.ndarray, tol: float, max_iter: int) -> np.ndarray:
    """Newton steps, halved until they don't lower the objective, until they are shorter than `tol`.

    `evaluate` returns the objective, its gradient and the sparse Fisher information.
    """
    objective, grad, info = evaluate(theta)
    for _ in range(max_iter):
        step = _solve(*info, grad)
        scale = 1.0
        while True:
            candidate = theta + scale * step
            new_objective, new_grad, new_info = evaluate(candidate)
            if new_objective >= objective - 1e-12 * abs(objective) or scale < 1e-6:
                break
            scale /= 2
        theta, objective, grad, info = candidate, new_objective, new_grad, new_info
        if np.abs(scale * step).max() < tol:
            return theta
    raise RuntimeError(f"the Poisson fit did not converge in {max_iter} steps")


def poisson_strengths(matches: DataFrame, *, home: str = "home", away: str = "away",
                      home_goals: str = "home_goals", away_goals: str = "away_goals",
                      penalty: float = 0.01, tol: float = 1e-10, max_iter: int = 100,
                      job: str = "poisson_strengths") -> DataFrame:
    """One row per team: ``team``, ``attack``, ``defence``, ``mu`` and
    ``home`` (the last two equal on every row). Rows of ``matches`` with a
    NULL team or NULL goals are ignored."""
    spark = matches.sparkSession
    valid = matches.where(F.col(home).isNotNull() & F.col(away).isNotNull()
                          & F.col(home_goals).isNotNull() & F.col(away_goals).isNotNull())
    keep = Materializer(spark, job)
    pairs = keep(_pair_table(valid, home, away, home_goals, away_goals))

    ids = sorted(r.t for r in pairs.select(F.col("h").alias("t")).union(
        pairs.select(F.col("a").alias("t"))).distinct().collect())
    team_type = pairs.schema["h"].dataType
    out_schema = T.StructType([
        T.StructField("team", team_type), T.StructField("attack", T.DoubleType()),
        T.StructField("defence", T.DoubleType()), T.StructField("mu", T.DoubleType()),
        T.StructField("home", T.DoubleType())])
    if not ids:
        keep.close()
        return spark.createDataFrame([], out_schema)
    teams = len(ids)
    size = 2 + 2 * teams

    totals = pairs.agg(F.sum("n").alias("n"), F.sum("hg").alias("hg"),
                       F.sum("ag").alias("ag")).first()
    theta = np.zeros(size)
    theta[0] = math.log(max(totals.ag, 0.5) / totals.n)
    theta[1] = math.log(max(totals.hg, 0.5) / max(totals.ag, 0.5))

    index_schema = T.StructType([T.StructField("team", team_type),
                                 T.StructField("k", T.IntegerType())])
    index = keep(spark.createDataFrame(list(zip(ids, range(teams))), index_schema))
    indexed = (pairs
               .join(index.select(F.col("team").alias("h"), F.col("k").alias("ih")), "h")
               .join(index.select(F.col("team").alias("a"), F.col("k").alias("ia")), "a")
               .select("ih", "ia", "n", "hg", "ag"))
    indexed = keep(indexed)
    shares = _entries(teams)
    met = indexed.select("ih", "ia", F.col("n").cast("int").alias("n")).toArrow()
    information = _information(*[met.column(c).to_numpy().astype(np.int64) for c in ("ih", "ia", "n")], teams)
    penalised = np.r_[0.0, 0.0, np.ones(2 * teams)]
    diagonal = np.arange(2, size)

    def evaluate(theta):
        params = spark.createDataFrame(pa.table({
            "k": np.arange(teams, dtype=np.int32), "att": theta[2:2 + teams], "def": theta[2 + teams:]}))
        sums = (indexed
                .join(params.select(F.col("k").alias("ih"), F.col("att").alias("att_h"),
                                    F.col("def").alias("def_h")), "ih")
                .join(params.select(F.col("k").alias("ia"), F.col("att").alias("att_a"),
                                    F.col("def").alias("def_a")), "ia")
                .withColumn("mu", F.lit(float(theta[0])))
                .withColumn("adv", F.lit(float(theta[1])))
                .select(F.inline(shares))
                .groupBy("i").agg(F.sum("v").alias("v"))
                .toArrow())
        by_index = np.zeros(1 + size)
        by_index[sums.column("i").to_numpy() + 1] = sums.column("v").to_numpy()
        objective = float(by_index[0]) - penalty * float((penalised * theta ** 2).sum())
        grad = by_index[1:] - 2 * penalty * penalised * theta
        i, j, v = information(theta)
        return objective, grad, (np.r_[i, diagonal], np.r_[j, diagonal], np.r_[v, np.full(2 * teams, 2 * penalty)])

    theta = _maximise(evaluate, theta, tol, max_iter)

    rows = [(t, float(theta[2 + k]), float(theta[2 + teams + k]), float(theta[0]),
             float(theta[1])) for k, t in enumerate(ids)]
    keep.close()
    return spark.createDataFrame(rows, out_schema)


def _fit_pairs(pairs: pd.DataFrame, penalty: float, tol: float = 1e-10, max_iter: int = 100) -> pd.DataFrame:
    """Strengths of the teams of one pair table; NULL if one side never scored, as no finite optimum exists."""
    teams, index = np.unique(np.concatenate([pairs["h"], pairs["a"]]), return_inverse=True)
    count = len(teams)
    home, away = index[:len(pairs)], index[len(pairs):]
    n, home_goals, away_goals = (pairs[c].to_numpy(float) for c in ("n", "hg", "ag"))
    if not home_goals.sum() or not away_goals.sum():
        return pd.DataFrame({"team": teams}).reindex(columns=["team", "attack", "defence", "mu", "home"])
    mu, advantage = np.zeros(len(pairs), np.int64), np.ones(len(pairs), np.int64)
    # Parameters that make up the log rate of each side's goals, with their signs.
    sides = [(home_goals, [(mu, 1), (advantage, 1), (home + 2, 1), (away + 2 + count, -1)]),
             (away_goals, [(mu, 1), (away + 2, 1), (home + 2 + count, -1)])]
    penalised = np.r_[0.0, 0.0, np.ones(2 * count)]
    diagonal = np.arange(2, 2 + 2 * count)

    def evaluate(theta):
        objective = -penalty * float((penalised * theta ** 2).sum())
        grad = -2 * penalty * penalised * theta
        rows, columns, values = [diagonal], [diagonal], [np.full(2 * count, 2 * penalty)]
        for goals, terms in sides:
            log_rate = sum(sign * theta[i] for i, sign in terms)
            rate = n * np.exp(log_rate)
            objective += float((goals * log_rate - rate).sum())
            for i, sign in terms:
                grad += sign * np.bincount(i, weights=goals - rate, minlength=len(theta))
                for j, other in terms:
                    rows.append(i)
                    columns.append(j)
                    values.append(rate * (sign * other))
        return objective, grad, tuple(np.concatenate(x) for x in (rows, columns, values))

    start = np.zeros(2 + 2 * count)
    start[0] = math.log(away_goals.sum() / n.sum())
    start[1] = math.log(home_goals.sum() / away_goals.sum())
    theta = _maximise(evaluate, start, tol, max_iter)
    return pd.DataFrame({"team": teams, "attack": theta[2:2 + count], "defence": theta[2 + count:],
                         "mu": theta[0], "home": theta[1]})


def poisson_strengths_by_group(matches: DataFrame, group: str, *, home: str = "home", away: str = "away",
                               home_goals: str = "home_goals", away_goals: str = "away_goals",
                               penalty: float = 0.01) -> DataFrame:
    """A fit of its own per value of ``group``: group, team, attack, defence, mu and home.

    Matches are first summed up per pair of teams, so a task holds one number
    of rows per group that depends on the pairs that met in it, not on the
    matches. Groups are fitted at the same time. A group in which one side
    never scored keeps its teams, with NULL strengths. Rows with a NULL group,
    team or goals are ignored.
    """
    known = matches.dropna(subset=[group, home, away, home_goals, away_goals])
    pairs = _pair_table(known, home, away, home_goals, away_goals, [F.col(group).alias("grp")])

    def fit(pairs: pd.DataFrame) -> pd.DataFrame:
        return _fit_pairs(pairs, penalty).assign(grp=pairs["grp"].iloc[0])

    types = pairs.schema["grp"].dataType.simpleString(), pairs.schema["h"].dataType.simpleString()
    fitted = pairs.groupBy("grp").applyInPandas(
        fit, f"grp {types[0]}, team {types[1]}, attack double, defence double, mu double, home double")
    return fitted.withColumnRenamed("grp", group)
