"""Declared schemas of the raw source tables.

Sources are always read with these schemas, never with type guessing, so a changed
upstream type fails the read instead of silently changing results.
"""

from pyspark.sql import types as T

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
_F, _B, _TS, _DT = T.FloatType(), T.BooleanType(), T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


WEB_EVENTS = _schema(
    ("user_id", _L), ("device_id", _L), ("ip", _S), ("host", _S), ("url", _S),
    ("referrer", _S), ("user_agent", _S), ("event_time", _TS), ("received_at", _TS),
    ("payload", _S),
)

DEVICES = _schema(
    ("device_id", _L), ("browser_type", _S), ("browser_version_major", _I),
    ("os_type", _S), ("device_type", _S),
)

ACTOR_FILMS = _schema(
    ("actor", _S), ("actorid", _S), ("film", _S), ("year", _I), ("votes", _I),
    ("rating", _F), ("filmid", _S),
)

PLAYER_SEASONS = _schema(
    ("player_name", _S), ("age", _I), ("height", _S), ("weight", _I), ("college", _S),
    ("country", _S), ("draft_year", _S), ("draft_round", _S), ("draft_number", _S),
    ("gp", _I), ("pts", _F), ("reb", _F), ("ast", _F), ("season", _I),
)

GAMES = _schema(
    ("game_id", _L), ("game_date_est", _DT), ("season", _I), ("home_team_id", _L),
    ("visitor_team_id", _L), ("game_status_text", _S), ("pts_home", _I), ("pts_away", _I),
    ("home_team_wins", _I),
)

GAME_STAT_COLUMNS = (
    "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast", "stl",
    "blk", "turnovers", "pf", "pts", "plus_minus",
)

GAME_DETAILS = _schema(
    ("game_id", _L), ("team_id", _L), ("team_abbreviation", _S), ("team_city", _S),
    ("player_id", _L), ("player_name", _S), ("nickname", _S), ("start_position", _S),
    ("comment", _S), ("min", _S), *[(c, _D) for c in GAME_STAT_COLUMNS],
)

MATCHES = _schema(
    ("match_id", _S), ("mapid", _S), ("is_team_game", _B), ("playlist_id", _S),
    ("game_variant_id", _S), ("is_match_over", _B), ("completion_date", _TS),
    ("game_mode", _S),
)

MATCH_DETAILS = _schema(
    ("match_id", _S), ("player_gamertag", _S), ("team_id", _I), ("player_total_kills", _I),
    ("player_total_deaths", _I), ("player_total_assists", _I), ("did_win", _I),
)

MEDALS_MATCHES_PLAYERS = _schema(
    ("match_id", _S), ("player_gamertag", _S), ("medal_id", _L), ("count", _I),
)

MAPS = _schema(("mapid", _S), ("name", _S), ("description", _S))

MEDALS = _schema(("medal_id", _L), ("name", _S), ("classification", _S), ("difficulty", _I))

_NTZ = T.TimestampNTZType()

ORDERS = _schema(
    ("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S), ("o_totalprice", _D),
    ("o_orderdate", _NTZ), ("o_orderpriority", _S),
)

LINEITEM = _schema(
    ("l_orderkey", _L), ("l_partkey", _L), ("l_suppkey", _L), ("l_linenumber", _I), ("l_quantity", _D),
    ("l_extendedprice", _D), ("l_discount", _D), ("l_tax", _D), ("l_returnflag", _S), ("l_linestatus", _S),
    ("l_shipdate", _NTZ),
)

PART = _schema(
    ("p_partkey", _L), ("p_name", _S), ("p_brand", _S), ("p_type", _S), ("p_size", _I), ("p_retailprice", _D),
)

SCHEMAS: dict[str, T.StructType] = {
    "web_events": WEB_EVENTS,
    "devices": DEVICES,
    "actor_films": ACTOR_FILMS,
    "player_seasons": PLAYER_SEASONS,
    "games": GAMES,
    "game_details": GAME_DETAILS,
    "matches": MATCHES,
    "match_details": MATCH_DETAILS,
    "medals_matches_players": MEDALS_MATCHES_PLAYERS,
    "maps": MAPS,
    "medals": MEDALS,
    "orders": ORDERS,
    "lineitem": LINEITEM,
    "part": PART,
}

# Declared keys of the source tables, used by key audits.
KEYS: dict[str, tuple[str, ...]] = {
    "game_details": ("game_id", "team_id", "player_id"),
    "actor_films": ("actorid", "filmid"),
    "player_seasons": ("player_name", "season"),
    "games": ("game_id",),
    "devices": ("device_id",),
    "match_details": ("match_id", "player_gamertag"),
    "matches": ("match_id",),
    "medals_matches_players": ("match_id", "player_gamertag", "medal_id"),
    "maps": ("mapid",),
    "medals": ("medal_id",),
}
