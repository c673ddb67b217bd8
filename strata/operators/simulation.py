"""Seeded simulation of the matches that a league has left.

Goals are independent Poisson draws. The runs of a league are cut into blocks
that Spark spreads over tasks; every block seeds its own generator from the
league and the block's number, so a rerun, or a task repeated after a lost
executor, draws the same goals.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A chance is off by more than 0.02 in about one of 10^7 results with this many runs.
RUNS = 20_000
BLOCK_RUNS = 250
_FIXTURES_AT_ONCE = 4096


@F.pandas_udf(T.StructType([T.StructField(side, T.DoubleType()) for side in ("home", "away")]))
def expected_points(home_rate: pd.Series, away_rate: pd.Series) -> pd.DataFrame:
    """Mean points of both sides of a match whose goals have the given rates: 3 a win, 1 a draw."""
    rates = np.stack([home_rate, away_rate])
    highest = rates.max(initial=0.0)
    goals = np.arange(int(highest + 12 * np.sqrt(highest)) + 25)
    log_factorial = np.cumsum(np.log(np.maximum(goals, 1)))
    home, away = np.exp(goals * np.log(rates)[..., None] - rates[..., None] - log_factorial)
    draw = (home * away).sum(axis=1)
    home_win = (home[:, 1:] * away.cumsum(axis=1)[:, :-1]).sum(axis=1)
    away_win = (away[:, 1:] * home.cumsum(axis=1)[:, :-1]).sum(axis=1)
    return pd.DataFrame({"home": 3 * home_win + draw, "away": 3 * away_win + draw})


def _play(key: tuple, teams: pd.DataFrame, fixtures: pd.DataFrame) -> np.ndarray:
    """In how many runs of a block each team has nobody ahead of it."""
    rng = np.random.default_rng(zlib.crc32(repr(key).encode()))
    points, difference, scored = (np.repeat(teams[c].to_numpy(np.int64)[:, None], BLOCK_RUNS, axis=1)
                                  for c in ("points", "goal_difference", "goals_for"))
    for first in range(0, len(fixtures), _FIXTURES_AT_ONCE):
        part = fixtures.iloc[first:first + _FIXTURES_AT_ONCE]
        goals = {side: rng.poisson(part[f"{side}_rate"].to_numpy()[:, None], (len(part), BLOCK_RUNS)) for side in ("home", "away")}
        for side, other in (("home", "away"), ("away", "home")):
            team = np.searchsorted(teams["team"], part[side])
            won, drawn = goals[side] > goals[other], goals[side] == goals[other]
            np.add.at(points, team, 3 * won + drawn)
            np.add.at(difference, team, goals[side] - goals[other])
            np.add.at(scored, team, goals[side])
    leading = np.ones(points.shape, bool)
    for column in (points, difference, scored):
        leading &= column == np.where(leading, column, np.iinfo(np.int64).min).max(axis=0)
    return leading.sum(axis=1)


def first_place_chances(table: DataFrame, fixtures: DataFrame, league: Sequence[str]) -> DataFrame:
    """Chance of each team that none of its league ends ahead: the ``league`` columns, team, p_first.

    ``table`` has one row per team with points, goal_difference and goals_for
    so far, compared in this order; ``fixtures`` has match_id, home, away,
    home_rate and away_rate. A shared first place counts for each team.
    """
    blocks = F.explode(F.sequence(F.lit(0), F.lit(RUNS // BLOCK_RUNS - 1))).alias("block")
    keys = [*league, "block"]

    def simulate(key: tuple, teams: pd.DataFrame, left: pd.DataFrame) -> pd.DataFrame:
        teams = teams.sort_values("team")
        return teams[[*league, "team"]].assign(firsts=_play(key, teams, left.sort_values("match_id")))

    schema = ", ".join(f"{c} {table.schema[c].dataType.simpleString()}" for c in [*league, "team"])
    runs = (table.select("*", blocks).groupBy(*keys).cogroup(fixtures.select("*", blocks).groupBy(*keys))
            .applyInPandas(simulate, f"{schema}, firsts long"))
    return runs.groupBy(*league, "team").agg((F.sum("firsts") / RUNS).alias("p_first"))
