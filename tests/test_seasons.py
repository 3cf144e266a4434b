"""Ratings and season reports on small built inputs."""

import numpy as np
import pandas as pd

from courtside.plans.seasons import season_ratings, team_ratings


def test_ratings_minimise_the_penalised_error():
    rng = np.random.default_rng(2)
    rows = [("s", h, a, int(rng.random() < 0.2), float(rng.integers(-20, 20)))
            for h in range(6) for a in range(6) if h != a for _ in range(2)]
    games = pd.DataFrame(rows, columns=["season_year", "home_team_id", "away_team_id", "neutral_site", "m"])
    pairs = games.groupby(["season_year", "home_team_id", "away_team_id", "neutral_site"], as_index=False).agg(
        games=("m", "size"), margin=("m", "sum"))
    got = season_ratings(pairs, 1.0)

    def error(rating, advantage):
        off = (games.m - rating[games.home_team_id] + rating[games.away_team_id]
               - advantage * (games.neutral_site == 0))
        return (off ** 2).sum() + (rating ** 2).sum()

    rating, advantage = got.rating.to_numpy(), got.home_advantage[0]
    best = error(rating, advantage)
    for _ in range(200):
        assert error(rating + rng.normal(size=6) * 0.01, advantage + rng.normal() * 0.01) > best - 1e-6
    assert abs(rating.sum()) < 1e-4
    assert (got.games == 20).all()


def test_only_neutral_games_give_no_home_advantage():
    pairs = pd.DataFrame({"season_year": ["s"], "home_team_id": [1], "away_team_id": [2], "neutral_site": [1],
                          "games": [1], "margin": [9]})
    got = season_ratings(pairs, 1.0)
    assert got.home_advantage.tolist() == [0, 0]
    assert got.rating.tolist() == [3, -3]


def test_seasons_are_rated_apart(spark, sf0001):
    got = team_ratings(spark, sf0001).toPandas()
    assert (got.groupby("season_year").rating.sum().abs() < 1e-3).all()
    assert (got.groupby("season_year").home_advantage.nunique() == 1).all()
