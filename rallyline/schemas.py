"""Declared schemas of the feeds and of the bronze, silver and summary tables.

Feeds are always read under these schemas: inference would scan the data
twice and would type a column differently from one landing to the next.
"""

from __future__ import annotations

from pyspark.sql import types as T

PLAYER_ENTRY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("self", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("connections", T.StructType([T.StructField("pair", T.StringType())])),
    ]
)

MATCH_CONNECTIONS = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("tournament", "head2head", "stats", "live", "prev", "video")]
)

MATCH_DOCUMENT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("self", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("round_name", T.StringType()),
        T.StructField("index", T.IntegerType()),
        T.StructField("played_at", T.StringType()),
        T.StructField("schedule_label", T.StringType()),
        T.StructField("court", T.StringType()),
        T.StructField("court_order", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("score", T.StringType()),
        T.StructField("winner", T.StringType()),
        T.StructField("started_time", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField(
            "players",
            T.StructType(
                [
                    T.StructField("team_1", T.ArrayType(PLAYER_ENTRY)),
                    T.StructField("team_2", T.ArrayType(PLAYER_ENTRY)),
                ]
            ),
        ),
        T.StructField("connections", MATCH_CONNECTIONS),
    ]
)

GAME = T.StructType(
    [
        T.StructField("game_number", T.IntegerType()),
        T.StructField("game_score", T.StringType()),
        T.StructField("points", T.ArrayType(T.StringType())),
    ]
)

SET = T.StructType(
    [
        T.StructField("set_number", T.IntegerType()),
        T.StructField("games", T.ArrayType(GAME)),
    ]
)

SCORE_DOCUMENT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("self", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("sets", T.ArrayType(SET)),
        T.StructField("connections", T.StructType([T.StructField("match", T.StringType())])),
    ]
)

PLAYER_RECORD = PLAYER_ENTRY

LANDING_COLUMNS = [
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
]

LANDED_MATCH_DOCUMENT = T.StructType(MATCH_DOCUMENT.fields + LANDING_COLUMNS)
LANDED_SCORE_DOCUMENT = T.StructType(SCORE_DOCUMENT.fields + LANDING_COLUMNS)
LANDED_PLAYER_RECORD = T.StructType(PLAYER_RECORD.fields + [T.StructField("landed_at", T.TimestampType())])

FEED_FILE = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

BRONZE_MATCH = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("played_at", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("round_name", T.StringType()),
        T.StructField("team_1_backhand", T.StringType()),
        T.StructField("team_1_drive", T.StringType()),
        T.StructField("team_2_backhand", T.StringType()),
        T.StructField("team_2_drive", T.StringType()),
        T.StructField("score", T.StringType()),
        T.StructField("winner", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

BRONZE_POINT = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("set_number", T.IntegerType()),
        T.StructField("game_number", T.IntegerType()),
        T.StructField("game_score_start", T.StringType()),
        T.StructField("point_number", T.IntegerType()),
        T.StructField("point_score_start", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

SILVER_MATCH = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("played_at", T.DateType()),
        T.StructField("category", T.StringType()),
        T.StructField("round_name", T.StringType()),
        T.StructField("team_1_backhand", T.StringType()),
        T.StructField("team_1_drive", T.StringType()),
        T.StructField("team_2_backhand", T.StringType()),
        T.StructField("team_2_drive", T.StringType()),
        T.StructField("score", T.StringType()),
        T.StructField("winner", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("duration_minutes", T.DoubleType()),
    ]
)

# One line of a landed file that holds many API responses; ``received_at`` counts microseconds since 1970.
LANDED_RESPONSE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("received_at", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

SILVER_POINT = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("set_number", T.IntegerType()),
        T.StructField("game_number", T.IntegerType()),
        T.StructField("point_number", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("set_score_team_1", T.IntegerType()),
        T.StructField("set_score_team_2", T.IntegerType()),
        T.StructField("game_score_team_1", T.IntegerType()),
        T.StructField("game_score_team_2", T.IntegerType()),
        T.StructField("point_score_team_1", T.StringType()),
        T.StructField("point_score_team_2", T.StringType()),
        T.StructField("is_tiebreak", T.BooleanType()),
        T.StructField("is_deuce", T.BooleanType()),
        T.StructField("is_game_point", T.BooleanType()),
        T.StructField("is_set_point", T.BooleanType()),
        T.StructField("is_match_point", T.BooleanType()),
    ]
)

MATCH_SUMMARY = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("played_at", T.DateType()),
        T.StructField("match_count", T.LongType()),
        T.StructField("avg_duration_minutes", T.DoubleType()),
        T.StructField("days_since_last_match", T.IntegerType()),
    ]
)

GAME_START = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("set_number", T.IntegerType()),
        T.StructField("game_number", T.IntegerType()),
        T.StructField("serving_team", T.IntegerType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)
