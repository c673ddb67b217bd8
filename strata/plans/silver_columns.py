"""What the columns of the silver tables hold; stored as comments with the tables."""

_SEASON = "Season year (e.g. 2025)."
_LOADED = "UTC date of the load that brought the row."

SILVER_COLUMNS = {
    "matches": {
        "match_id": "Unique match identifier from the source API.",
        "season": _SEASON,
        "matchday": "Matchday number within the season.",
        "stage": "Stage of the competition (e.g. REGULAR_SEASON).",
        "match_timestamp": "Match kick-off date and time in UTC.",
        "match_date": "Match kick-off date (date only).",
        "competition_id": "Competition identifier.",
        "competition_name": "Competition name (e.g. Premier League).",
        "competition_code": "Competition code (e.g. PL).",
        "home_team_id": "Home team identifier.",
        "home_team_name": "Home team full name.",
        "home_team_short_name": "Home team short name.",
        "home_team_tla": "Home team three-letter abbreviation.",
        "away_team_id": "Away team identifier.",
        "away_team_name": "Away team full name.",
        "away_team_short_name": "Away team short name.",
        "away_team_tla": "Away team three-letter abbreviation.",
        "result": "Match winner (HOME_TEAM, AWAY_TEAM, or DRAW).",
        "match_duration": "Match duration type (REGULAR, EXTRA_TIME, PENALTY_SHOOTOUT).",
        "full_time_home_goals": "Goals scored by the home team at full time.",
        "full_time_away_goals": "Goals scored by the away team at full time.",
        "half_time_home_goals": "Goals scored by the home team at half time.",
        "half_time_away_goals": "Goals scored by the away team at half time.",
        "goal_difference": "Full-time goal difference (home goals minus away goals).",
        "result_label": "Human-readable result label (Home Win, Away Win, Draw).",
        "last_updated": _LOADED,
    },
    "standings": {
        "team_id": "Team identifier from the source API.",
        "season": _SEASON,
        "standing_type": "Type of standing (TOTAL, HOME, AWAY).",
        "team_name": "Team full name.",
        "team_short_name": "Team short name.",
        "team_tla": "Team three-letter abbreviation.",
        "position": "League position.",
        "points": "Total points accumulated.",
        "played_games": "Number of games played.",
        "won": "Number of games won.",
        "drawn": "Number of games drawn.",
        "lost": "Number of games lost.",
        "goals_for": "Total goals scored.",
        "goals_against": "Total goals conceded.",
        "goal_difference": "Goal difference (goals scored minus goals conceded).",
        "form": "Recent form string (e.g. WWDLW).",
        "win_rate": "Proportion of games won (won / played_games).",
        "draw_rate": "Proportion of games drawn (drawn / played_games).",
        "loss_rate": "Proportion of games lost (lost / played_games).",
        "last_updated": _LOADED,
    },
    "top_scorers": {
        "player_id": "Player identifier from the source API.",
        "season": _SEASON,
        "player_name": "Player full name.",
        "first_name": "Player first name.",
        "last_name": "Player last name.",
        "date_of_birth": "Player date of birth.",
        "nationality": "Player nationality.",
        "position": "Player position (e.g. Centre-Forward).",
        "team_id": "Current team identifier.",
        "team_name": "Current team full name.",
        "team_short_name": "Current team short name.",
        "team_tla": "Current team three-letter abbreviation.",
        "goals": "Total goals scored.",
        "assists": "Total assists.",
        "penalty_goals": "Goals scored from the penalty spot.",
        "played_matches": "Number of matches played.",
        "open_play_goals": "Goals scored from open play (goals minus penalty goals).",
        "goals_per_match": "Average goals scored per match played.",
        "last_updated": _LOADED,
    },
}
