"""Reference SQL (DuckDB dialect) for the point-table reports, over a ``point_rows`` view.

The tests run these beside the Spark jobs and compare results. They state the
scoring rules a second time, in plain SQL, independently of the column
expressions the jobs use.
"""

# Parsed game scores (g1, g2) and point tokens (p1, p2) of every point row.
PARSED_POINTS_CTE = r"""
parsed AS (
  SELECT *,
    TRY_CAST(regexp_extract(game_score_start, '^\s*(\d+)\s*-\s*(\d+)\s*$', 1) AS INTEGER) AS g1,
    TRY_CAST(regexp_extract(game_score_start, '^\s*(\d+)\s*-\s*(\d+)\s*$', 2) AS INTEGER) AS g2,
    NULLIF(NULLIF(regexp_extract(point_score_start, '^\s*([^:\-]+)\s*[:\-]\s*([^:\-]+)\s*$', 1), ''), 'nan') AS p1,
    NULLIF(NULLIF(regexp_extract(point_score_start, '^\s*([^:\-]+)\s*[:\-]\s*([^:\-]+)\s*$', 2), ''), 'nan') AS p2
  FROM point_rows
)"""

# Winner of every set from its closing row, and the set score before it.
SET_SCORES_CTE = r"""
closing AS (
  SELECT match_id, set_number, game_number, point_number, game_score_start, point_score_start,
    row_number() OVER (
      PARTITION BY match_id, set_number
      ORDER BY game_number DESC NULLS LAST, point_number DESC NULLS LAST, created_at DESC NULLS LAST,
               game_score_start DESC NULLS LAST, point_score_start DESC NULLS LAST) AS rn
  FROM point_rows
),
closing_scores AS (
  SELECT match_id, set_number, game_number, point_number,
    TRY_CAST(regexp_extract(string_split(game_score_start, '-')[1], '^\s*(\d+)\s*$', 1) AS INTEGER) AS cg1,
    TRY_CAST(regexp_extract(string_split(game_score_start, '-')[2], '^\s*(\d+)\s*$', 1) AS INTEGER) AS cg2,
    TRY_CAST(regexp_extract(string_split_regex(point_score_start, '[:\-]')[1], '^\s*(\d+)\s*$', 1) AS INTEGER) AS ct1,
    TRY_CAST(regexp_extract(string_split_regex(point_score_start, '[:\-]')[2], '^\s*(\d+)\s*$', 1) AS INTEGER) AS ct2
  FROM closing WHERE rn = 1
),
set_wins AS (
  SELECT match_id, set_number,
    CASE WHEN cg1 > cg2 OR (cg1 = cg2 AND ct1 > ct2) THEN 1
         WHEN cg2 > cg1 OR (cg1 = cg2 AND ct2 > ct1) THEN 2
         ELSE 0 END AS winner
  FROM closing_scores
),
set_scores AS (
  SELECT a.match_id, a.set_number, a.winner,
    CAST(count(b.set_number) FILTER (WHERE b.winner = 1) AS INTEGER) AS set_score_team_1,
    CAST(count(b.set_number) FILTER (WHERE b.winner = 2) AS INTEGER) AS set_score_team_2
  FROM set_wins a
  LEFT JOIN set_wins b ON a.match_id = b.match_id AND b.set_number < a.set_number
  GROUP BY a.match_id, a.set_number, a.winner
)"""

# Every point row with set scores, leader and the five flags.
FLAGGED_POINTS_CTE = (
    "WITH"
    + PARSED_POINTS_CTE
    + ","
    + SET_SCORES_CTE
    + r""",
scored AS (
  SELECT p.*, s.set_score_team_1, s.set_score_team_2,
    coalesce(p.g1 = 6 AND p.g2 = 6, false) AS is_tiebreak
  FROM parsed p
  LEFT JOIN set_scores s ON p.match_id = s.match_id AND p.set_number IS NOT DISTINCT FROM s.set_number
),
valued AS (
  SELECT *,
    coalesce((p1 = '40' AND p2 = '40')
             OR (is_tiebreak AND p1 = p2 AND CASE WHEN regexp_full_match(p1, '[0-9]+') THEN TRY_CAST(p1 AS BIGINT) END >= 6),
             false) AS is_deuce,
    CASE WHEN is_tiebreak THEN CASE WHEN regexp_full_match(p1, '[0-9]+') THEN TRY_CAST(p1 AS BIGINT) END
         ELSE CASE p1 WHEN '0' THEN 0 WHEN '15' THEN 1 WHEN '30' THEN 2 WHEN '40' THEN 3 WHEN 'A' THEN 4 END END AS v1,
    CASE WHEN is_tiebreak THEN CASE WHEN regexp_full_match(p2, '[0-9]+') THEN TRY_CAST(p2 AS BIGINT) END
         ELSE CASE p2 WHEN '0' THEN 0 WHEN '15' THEN 1 WHEN '30' THEN 2 WHEN '40' THEN 3 WHEN 'A' THEN 4 END END AS v2
  FROM scored
),
led AS (
  SELECT *, CASE WHEN v1 > v2 THEN 1 WHEN v2 > v1 THEN 2 ELSE 0 END AS leader FROM valued
),
sided AS (
  SELECT *,
    CASE leader WHEN 1 THEN v1 WHEN 2 THEN v2 END AS lv,
    CASE leader WHEN 1 THEN v2 WHEN 2 THEN v1 END AS ov,
    CASE leader WHEN 1 THEN g1 WHEN 2 THEN g2 END AS lg,
    CASE leader WHEN 1 THEN g2 WHEN 2 THEN g1 END AS og,
    CASE leader WHEN 1 THEN set_score_team_1 WHEN 2 THEN set_score_team_2 END AS ls
  FROM led
),
game_points AS (
  SELECT *,
    coalesce(leader <> 0 AND CASE WHEN is_tiebreak THEN lv + 1 >= 7 AND lv + 1 - ov >= 2
                                  ELSE lv = 4 OR (lv = 3 AND ov <= 2) END, false) AS is_game_point
  FROM sided
),
set_points AS (
  SELECT *, coalesce(is_game_point AND lg + 1 >= 6 AND (lg + 1 - og >= 2 OR lg + 1 = 7), false) AS is_set_point
  FROM game_points
),
flagged AS (
  SELECT *, coalesce(is_set_point AND ls + 1 >= 2, false) AS is_match_point FROM set_points
)
"""
)

# Exact half-to-even rounding of 100 * k / n to one decimal, on integers.
_HALF_EVEN_PCT = """CASE WHEN n = 0 THEN NULL ELSE (
    (1000 * {k}) // n + CASE WHEN 2 * ((1000 * {k}) % n) > n THEN 1
                             WHEN 2 * ((1000 * {k}) % n) = n AND ((1000 * {k}) // n) % 2 = 1 THEN 1
                             ELSE 0 END) / 10.0 END"""

POINT_FLAG_RATES_SQL = FLAGGED_POINTS_CTE + f"""
, totals AS (
  SELECT count(DISTINCT match_id) AS match_count, count(*) AS n,
    count(*) FILTER (WHERE is_tiebreak) AS k_tb, count(*) FILTER (WHERE is_deuce) AS k_de,
    count(*) FILTER (WHERE is_game_point) AS k_gp, count(*) FILTER (WHERE is_set_point) AS k_sp,
    count(*) FILTER (WHERE is_match_point) AS k_mp
  FROM flagged
)
SELECT match_count,
  (n // 100 + CASE WHEN 2 * (n % 100) > 100 THEN 1 WHEN 2 * (n % 100) = 100 AND (n // 100) % 2 = 1 THEN 1 ELSE 0 END) / 10.0
    AS points_thousands,
  {_HALF_EVEN_PCT.format(k='k_tb')} AS tiebreak_pct,
  {_HALF_EVEN_PCT.format(k='k_de')} AS deuce_pct,
  {_HALF_EVEN_PCT.format(k='k_gp')} AS game_point_pct,
  {_HALF_EVEN_PCT.format(k='k_sp')} AS set_point_pct,
  {_HALF_EVEN_PCT.format(k='k_mp')} AS match_point_pct
FROM totals
"""

KEY_POINTS_PER_MATCH_SQL = FLAGGED_POINTS_CTE + """
SELECT match_id, count(*) AS point_rows_count,
  count(*) FILTER (WHERE is_tiebreak) AS tiebreak_rows, count(*) FILTER (WHERE is_deuce) AS deuce_rows,
  count(*) FILTER (WHERE is_game_point) AS game_points, count(*) FILTER (WHERE is_set_point) AS set_points,
  count(*) FILTER (WHERE is_match_point) AS match_points
FROM flagged GROUP BY match_id
"""

MATCH_POINTS_SQL = FLAGGED_POINTS_CTE + """
SELECT match_id, set_number, game_number, point_number, created_at, game_score_start, point_score_start, leader
FROM flagged WHERE is_match_point
"""

SCORED_POINTS_SQL = FLAGGED_POINTS_CTE + """
SELECT match_id, set_number, game_number, point_number,
  set_score_team_1, set_score_team_2, g1 AS game_score_team_1, g2 AS game_score_team_2,
  p1 AS point_score_team_1, p2 AS point_score_team_2,
  is_tiebreak, is_deuce, is_game_point, is_set_point, is_match_point
FROM flagged
"""

GAME_LEADERS_SQL = FLAGGED_POINTS_CTE + """
SELECT match_id, set_number, game_number, point_number, created_at, leader FROM flagged
"""

TIEBREAK_DEUCE_FLAGS_SQL = FLAGGED_POINTS_CTE + """
SELECT match_id, set_number, game_number, point_number, created_at, is_tiebreak, is_deuce FROM flagged
"""

PARSED_POINT_SCORES_SQL = "WITH" + PARSED_POINTS_CTE + """
SELECT match_id, set_number, game_number, point_number, created_at,
  g1 AS game_score_team_1, g2 AS game_score_team_2, p1 AS point_score_team_1, p2 AS point_score_team_2
FROM parsed
"""

SET_CLOSING_SCORES_SQL = "WITH" + SET_SCORES_CTE + """
SELECT match_id, set_number, game_number, point_number,
  cg1 AS games_team_1, cg2 AS games_team_2, ct1 AS points_team_1, ct2 AS points_team_2
FROM closing_scores
"""

SET_RESULTS_SQL = "WITH" + SET_SCORES_CTE + """
SELECT match_id, set_number, winner, set_score_team_1, set_score_team_2 FROM set_scores
"""

# Per match: sets won by each team and the team that reached two sets first.
_MATCH_RESULTS_CTE = SET_SCORES_CTE + """,
running AS (
  SELECT match_id, set_number, winner,
    sum(CASE WHEN winner = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY match_id ORDER BY set_number
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS won_1,
    sum(CASE WHEN winner = 2 THEN 1 ELSE 0 END) OVER (PARTITION BY match_id ORDER BY set_number
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS won_2
  FROM set_wins WHERE set_number IS NOT NULL
),
reached AS (
  SELECT match_id,
    min(set_number) FILTER (WHERE won_1 >= 2) AS reach_1,
    min(set_number) FILTER (WHERE won_2 >= 2) AS reach_2
  FROM running GROUP BY match_id
),
match_results AS (
  SELECT m.match_id,
    CAST(count(DISTINCT w.set_number) AS INTEGER) AS set_count,
    CAST(count(DISTINCT w.set_number) FILTER (WHERE w.winner = 1) AS INTEGER) AS sets_team_1,
    CAST(count(DISTINCT w.set_number) FILTER (WHERE w.winner = 2) AS INTEGER) AS sets_team_2,
    CAST(CASE WHEN any_value(r.reach_1) IS NOT NULL AND (any_value(r.reach_2) IS NULL OR any_value(r.reach_1) < any_value(r.reach_2)) THEN 1
              WHEN any_value(r.reach_2) IS NOT NULL THEN 2 ELSE 0 END AS INTEGER) AS winner
  FROM (SELECT DISTINCT match_id FROM point_rows) m
  LEFT JOIN set_wins w ON w.match_id = m.match_id
  LEFT JOIN reached r ON r.match_id = m.match_id
  GROUP BY m.match_id
)"""

MATCH_RESULTS_SQL = "WITH" + _MATCH_RESULTS_CTE + """
SELECT match_id, set_count, sets_team_1, sets_team_2, winner FROM match_results
"""

COMEBACK_MATCHES_SQL = "WITH" + _MATCH_RESULTS_CTE + """
SELECT r.match_id, w.winner AS first_set_winner, r.winner AS match_winner, r.set_count
FROM match_results r JOIN set_wins w ON w.match_id = r.match_id AND w.set_number = 1
WHERE w.winner IN (1, 2) AND r.winner IN (1, 2) AND r.winner <> w.winner
"""

SCORELINE_DISTRIBUTION_SQL = "WITH" + _MATCH_RESULTS_CTE + """
SELECT sets_team_1, sets_team_2, count(*) AS match_count,
  count(*) / (SELECT count(*) FROM match_results) AS share
FROM match_results GROUP BY sets_team_1, sets_team_2
"""

DEUCE_GAMES_PER_MATCH_SQL = FLAGGED_POINTS_CTE + """
, games AS (
  SELECT match_id, set_number, game_number, count(*) FILTER (WHERE is_deuce) AS deuce_rows
  FROM flagged GROUP BY match_id, set_number, game_number
)
SELECT match_id, count(*) AS game_count, count(*) FILTER (WHERE deuce_rows > 0) AS deuce_games,
  sum(deuce_rows) AS deuce_rows
FROM games GROUP BY match_id
"""

REPEATED_POINT_SCORES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY match_id, set_number, game_number, point_number
      ORDER BY created_at DESC, game_score_start DESC NULLS LAST, point_score_start DESC NULLS LAST) AS rn
  FROM point_rows
), kept AS (SELECT * FROM ranked WHERE rn = 1)
SELECT a.match_id, count(*) AS positions,
  count(*) FILTER (WHERE a.point_number > 1 AND b.point_score_start IS NOT NULL AND a.point_score_start IS NOT NULL
                   AND a.point_score_start = b.point_score_start) AS repeated_points
FROM kept a
LEFT JOIN kept b ON b.match_id = a.match_id AND b.set_number IS NOT DISTINCT FROM a.set_number
  AND b.game_number IS NOT DISTINCT FROM a.game_number AND b.point_number = a.point_number - 1
GROUP BY a.match_id
"""

POINT_SEQUENCE_SQL = """
SELECT match_id, set_number, game_number, point_number, created_at,
  dense_rank() OVER (PARTITION BY match_id
                     ORDER BY set_number ASC NULLS FIRST, game_number ASC NULLS FIRST, point_number ASC NULLS FIRST)
    AS rally_index
FROM point_rows
"""

LONGEST_GAMES_SQL = """
WITH games AS (
  SELECT match_id, set_number, game_number, count(DISTINCT point_number) AS point_count
  FROM point_rows GROUP BY match_id, set_number, game_number
)
SELECT CAST(row_number() OVER (ORDER BY point_count DESC, match_id ASC NULLS FIRST, set_number ASC NULLS FIRST,
                                        game_number ASC NULLS FIRST) AS INTEGER) AS rank,
  match_id, set_number, game_number, point_count
FROM games
ORDER BY point_count DESC, match_id ASC NULLS FIRST, set_number ASC NULLS FIRST, game_number ASC NULLS FIRST
LIMIT 10
"""

SCORE_QUALITY_REPORT_SQL = "WITH" + PARSED_POINTS_CTE + """
SELECT count(*) AS rows_total,
  count(*) FILTER (WHERE g1 IS NULL OR g2 IS NULL) AS bad_game_score,
  count(*) FILTER (WHERE point_score_start IS NULL) AS null_point_score,
  count(*) FILTER (WHERE point_score_start IS NOT NULL AND (p1 IS NULL OR p2 IS NULL)) AS bad_point_score,
  count(*) FILTER (WHERE p1 IS NOT NULL AND p2 IS NOT NULL AND NOT coalesce(g1 = 6 AND g2 = 6, false)
                   AND (p1 NOT IN ('0', '15', '30', '40', 'A') OR p2 NOT IN ('0', '15', '30', '40', 'A')))
    AS unranked_point
FROM parsed
"""

DEDUP_BRONZE_POINTS_SQL = """
SELECT match_id, set_number, game_number, game_score_start, point_number, point_score_start, created_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY match_id, set_number, game_number, point_number
      ORDER BY created_at DESC NULLS LAST, game_score_start DESC NULLS LAST, point_score_start DESC NULLS LAST) AS rn
  FROM point_rows
) WHERE rn = 1
"""

SCAN_POINT_TABLE_SQL = """
SELECT match_id, set_number, game_number, game_score_start, point_number, point_score_start, created_at FROM point_rows
"""

SET_POINT_CONVERSION_SQL = FLAGGED_POINTS_CTE + """
, held AS (
  SELECT match_id, set_number, leader AS team, count(*) AS set_points FROM (
    SELECT DISTINCT match_id, set_number, game_number, point_number, leader FROM flagged WHERE is_set_point)
  GROUP BY match_id, set_number, leader
)
SELECT h.match_id, h.set_number, h.team, h.set_points, coalesce(w.winner = h.team, false) AS converted
FROM held h LEFT JOIN set_wins w ON w.match_id = h.match_id AND w.set_number IS NOT DISTINCT FROM h.set_number
"""
