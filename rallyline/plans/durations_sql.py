"""Reference SQL (DuckDB dialect) for sessions of play and estimated durations."""

from rallyline.plans.matches_sql import DEDUP_MATCH_ROWS_SQL, MINUTES

PLAY_SESSIONS_SQL = """
WITH counted AS (
  SELECT DISTINCT match_id, started_at, set_number, game_number FROM game_starts
  WHERE started_at IS NOT NULL AND landed_at <= started_at + INTERVAL 168 HOUR
),
marked AS (
  SELECT *, coalesce(started_at - lag(started_at) OVER w > INTERVAL 45 MINUTE, true) AS opens
  FROM counted WINDOW w AS (PARTITION BY match_id ORDER BY started_at, set_number, game_number)
),
numbered AS (
  SELECT *, sum(opens::int) OVER (PARTITION BY match_id ORDER BY started_at, set_number, game_number) AS session FROM marked
)
SELECT match_id, min(started_at) AS session_start, max(started_at) AS last_game_start,
  count(DISTINCT (set_number, game_number)) AS game_count
FROM numbered GROUP BY match_id, session
"""

ESTIMATED_DURATIONS_SQL = f"""
WITH played AS (
  SELECT match_id, sum(epoch_us(last_game_start) - epoch_us(session_start)) / 6e7 AS playing_minutes
  FROM ({PLAY_SESSIONS_SQL}) GROUP BY match_id HAVING playing_minutes > 0
),
latest AS (SELECT id, {MINUTES} AS minutes FROM ({DEDUP_MATCH_ROWS_SQL})),
both_known AS (SELECT id, minutes, playing_minutes FROM latest JOIN played ON id = match_id),
line AS (SELECT regr_slope(minutes, playing_minutes) AS b, regr_intercept(minutes, playing_minutes) AS a FROM both_known)
SELECT id, playing_minutes, a + b * playing_minutes AS estimated_minutes FROM both_known, line WHERE minutes IS NULL
"""
