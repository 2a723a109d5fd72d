"""Reference SQL (DuckDB dialect) for the match-table reports, over ``match_rows`` and ``point_rows`` views."""

from rallyline.plans.scoring_sql import FLAGGED_POINTS_CTE

# Duration text "H:M" to minutes; both fields whole numbers, else null.
_MINUTES = r"""(TRY_CAST(regexp_extract(string_split({d}, ':')[1], '^\s*(\d+)\s*$', 1) AS INTEGER) * 60
   + TRY_CAST(regexp_extract(string_split({d}, ':')[2], '^\s*(\d+)\s*$', 1) AS INTEGER))::DOUBLE"""

# ISO text to a date; other text null.
_DATE = r"""CASE WHEN regexp_full_match({d}, '\d{{4}}-\d{{2}}-\d{{2}}') THEN TRY_CAST(try_strptime({d}, '%Y-%m-%d') AS DATE) END"""

MINUTES = _MINUTES.format(d="duration")
PLAY_DATE = _DATE.format(d="played_at")

DURATION_MINUTES_SQL = f"SELECT id, created_at, duration, {MINUTES} AS duration_minutes FROM match_rows"

SILVER_MATCHES_SQL = f"""
SELECT id, {PLAY_DATE} AS played_at, category, round_name, team_1_backhand, team_1_drive, team_2_backhand,
  team_2_drive, score, winner, {MINUTES} AS duration_minutes
FROM match_rows
"""

MATCH_SUMMARY_SQL = f"""
SELECT category, d AS played_at, count(*) AS match_count, avg(m) AS avg_duration_minutes,
  CAST(DATE '2027-01-01' - d AS INTEGER) AS days_since_last_match
FROM (SELECT category, {PLAY_DATE} AS d, {MINUTES} AS m FROM match_rows)
WHERE category IS NOT NULL AND d IS NOT NULL
GROUP BY category, d
"""

MATCHES_IN_DATE_RANGE_SQL = f"""
SELECT * FROM match_rows WHERE {PLAY_DATE} BETWEEN DATE '2026-10-01' AND DATE '2026-10-31'
"""

MATCHES_MISSING_DURATION_SQL = "SELECT id, played_at, category, created_at FROM match_rows WHERE duration IS NULL"

LAST_PLAYED_BY_CATEGORY_SQL = f"""
SELECT category, max({PLAY_DATE}) AS last_played, count(*) AS match_rows_count
FROM match_rows WHERE category IS NOT NULL GROUP BY category
"""

PREVIEW_MATCHES_SQL = "SELECT * FROM match_rows ORDER BY id, created_at LIMIT 5"

DEDUP_MATCH_ROWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC,
    played_at DESC NULLS LAST, category DESC NULLS LAST, round_name DESC NULLS LAST,
    team_1_backhand DESC NULLS LAST, team_1_drive DESC NULLS LAST, team_2_backhand DESC NULLS LAST,
    team_2_drive DESC NULLS LAST, score DESC NULLS LAST, winner DESC NULLS LAST, duration DESC NULLS LAST) AS rn
  FROM match_rows
) WHERE rn = 1
"""

REPLACE_TABLE_SQL = "SELECT * FROM match_rows"

APPEND_TABLE_SQL = "SELECT * FROM match_rows UNION ALL SELECT * FROM match_rows WHERE played_at LIKE '2026%'"

POINTS_PER_MATCH_SQL = """
SELECT m.id, coalesce(p.n, 0) AS point_count, m.loads AS load_count
FROM (SELECT id, count(*) AS loads FROM match_rows GROUP BY id) m
LEFT JOIN (SELECT match_id, count(*) AS n FROM point_rows GROUP BY match_id) p ON p.match_id = m.id
"""

LOAD_TOTALS_SQL = """
SELECT (SELECT count(*) FROM match_rows) AS match_rows_count,
  (SELECT count(DISTINCT id) FROM match_rows) AS distinct_matches,
  (SELECT count(*) FROM point_rows) AS point_rows_count,
  (SELECT count(*) FROM point_rows WHERE match_id NOT IN (SELECT id FROM match_rows)) AS orphan_point_rows
"""

MATCH_LENGTHS_SQL = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC,
    played_at DESC NULLS LAST, category DESC NULLS LAST, round_name DESC NULLS LAST,
    team_1_backhand DESC NULLS LAST, team_1_drive DESC NULLS LAST, team_2_backhand DESC NULLS LAST,
    team_2_drive DESC NULLS LAST, score DESC NULLS LAST, winner DESC NULLS LAST, duration DESC NULLS LAST) AS rn
    FROM match_rows) WHERE rn = 1
), positions AS (
  SELECT match_id, count(*) AS n FROM (SELECT DISTINCT match_id, set_number, game_number, point_number FROM point_rows)
  GROUP BY match_id
)
SELECT l.id, {MINUTES} AS duration_minutes, coalesce(p.n, 0) AS point_positions,
  CASE WHEN {MINUTES} IS NULL OR {MINUTES} = 0 OR coalesce(p.n, 0) = 0 THEN NULL
       ELSE 100 * {MINUTES} / p.n END AS minutes_per_100_points
FROM latest l LEFT JOIN positions p ON p.match_id = l.id
"""

REPEATED_LOADS_SQL = """
SELECT m.id, m.loads AS load_count, m.first_at AS first_created_at, m.last_at AS last_created_at,
  coalesce(p.n, 0) AS point_rows_count
FROM (SELECT id, count(*) AS loads, min(created_at) AS first_at, max(created_at) AS last_at
      FROM match_rows GROUP BY id HAVING count(*) > 1) m
LEFT JOIN (SELECT match_id, count(*) AS n FROM point_rows GROUP BY match_id) p ON p.match_id = m.id
"""

# Latest match_rows row per id: its category and day of play.
_LATEST_MATCH_INFO = f"""
latest_info AS (
  SELECT id, category, {PLAY_DATE} AS played_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC,
      played_at DESC NULLS LAST, category DESC NULLS LAST, round_name DESC NULLS LAST,
      team_1_backhand DESC NULLS LAST, team_1_drive DESC NULLS LAST, team_2_backhand DESC NULLS LAST,
      team_2_drive DESC NULLS LAST, score DESC NULLS LAST, winner DESC NULLS LAST, duration DESC NULLS LAST) AS rn
    FROM match_rows) WHERE rn = 1
)"""

TIEBREAK_RATE_BY_CATEGORY_SQL = (
    "WITH"
    + _LATEST_MATCH_INFO
    + r"""
SELECT i.category, count(*) AS point_rows_count,
  count(*) FILTER (WHERE TRY_CAST(regexp_extract(p.game_score_start, '^\s*(\d+)\s*-\s*(\d+)\s*$', 1) AS INTEGER) = 6
                     AND TRY_CAST(regexp_extract(p.game_score_start, '^\s*(\d+)\s*-\s*(\d+)\s*$', 2) AS INTEGER) = 6)
    AS tiebreak_rows,
  100.0 * count(*) FILTER (WHERE TRY_CAST(regexp_extract(p.game_score_start, '^\s*(\d+)\s*-\s*(\d+)\s*$', 1) AS INTEGER) = 6
                     AND TRY_CAST(regexp_extract(p.game_score_start, '^\s*(\d+)\s*-\s*(\d+)\s*$', 2) AS INTEGER) = 6)
    / count(*) AS tiebreak_pct
FROM point_rows p JOIN latest_info i ON i.id = p.match_id
WHERE i.category IS NOT NULL
GROUP BY i.category
"""
)


DAILY_FLAG_RATES_SQL = (
    FLAGGED_POINTS_CTE
    + ","
    + _LATEST_MATCH_INFO
    + """
SELECT i.played_at, count(*) AS point_rows_count,
  100.0 * count(*) FILTER (WHERE f.is_tiebreak) / count(*) AS tiebreak_pct,
  100.0 * count(*) FILTER (WHERE f.is_deuce) / count(*) AS deuce_pct,
  100.0 * count(*) FILTER (WHERE f.is_game_point) / count(*) AS game_point_pct,
  100.0 * count(*) FILTER (WHERE f.is_set_point) / count(*) AS set_point_pct,
  100.0 * count(*) FILTER (WHERE f.is_match_point) / count(*) AS match_point_pct
FROM flagged f JOIN latest_info i ON i.id = f.match_id
WHERE i.played_at IS NOT NULL
GROUP BY i.played_at
"""
)

SUMMARY_EXPORT_SQL = f"""
SELECT coalesce(category, '') AS category, coalesce(strftime(d, '%Y-%m-%d'), '') AS played_at,
  CAST(count(*) AS VARCHAR) AS match_count, coalesce(CAST(avg(m) AS VARCHAR), '') AS avg_duration_minutes,
  CAST(CAST(DATE '2027-01-01' - d AS INTEGER) AS VARCHAR) AS days_since_last_match
FROM (SELECT category, {PLAY_DATE} AS d, {MINUTES} AS m FROM match_rows)
WHERE category IS NOT NULL AND d IS NOT NULL
GROUP BY category, d
"""

# Runs on Spark and DuckDB alike.
ROUND_POINTS_SQL = """
WITH positions AS (SELECT DISTINCT match_id, set_number, game_number, point_number FROM point_rows),
  per_match AS (SELECT match_id, count(*) AS points FROM positions GROUP BY match_id),
  rounds AS (SELECT DISTINCT id, round_name FROM match_rows WHERE round_name IS NOT NULL)
SELECT round_name, count(*) AS match_count, sum(points) AS point_count, min(points) AS fewest, max(points) AS most
FROM rounds JOIN per_match ON id = match_id
GROUP BY round_name
"""
