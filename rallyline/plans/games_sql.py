"""Reference SQL (DuckDB dialect) for the reports on single games, over ``point_rows`` and ``game_starts`` views."""

from rallyline.plans.scoring_sql import FLAGGED_POINTS_CTE

_BREAKS = FLAGGED_POINTS_CTE + """
, servers AS (
  SELECT match_id, set_number, game_number, serving_team FROM game_starts WHERE serving_team IN (1, 2)
  QUALIFY row_number() OVER (PARTITION BY match_id, set_number, game_number
                             ORDER BY landed_at DESC NULLS LAST, serving_team DESC) = 1
),
breaks AS (
  SELECT f.*, s.serving_team FROM flagged f JOIN servers s USING (match_id, set_number, game_number)
  WHERE is_game_point AND NOT is_tiebreak AND leader <> serving_team
)
"""

BREAK_POINTS_SQL = _BREAKS + """
SELECT match_id, set_number, game_number, point_number, created_at, game_score_start, point_score_start, serving_team
FROM breaks
"""

HOLD_RATES_SQL = _BREAKS + """
, last_rows AS (
  SELECT match_id, set_number, game_number, g1, g2 FROM parsed
  QUALIFY row_number() OVER (PARTITION BY match_id, set_number, game_number
    ORDER BY point_number DESC NULLS LAST, created_at DESC NULLS LAST, game_score_start DESC NULLS LAST,
             point_score_start DESC NULLS LAST) = 1
),
followed AS (
  SELECT *, lead(g1) OVER w AS n1, lead(g2) OVER w AS n2, lead(1) OVER w AS more FROM last_rows
  WINDOW w AS (PARTITION BY match_id, set_number ORDER BY game_number NULLS FIRST)
),
won AS (
  SELECT f.match_id, f.set_number, f.game_number, CASE
    WHEN more = 1 AND n1 = g1 + 1 AND n2 = g2 THEN 1
    WHEN more = 1 AND n2 = g2 + 1 AND n1 = g1 THEN 2
    WHEN more IS NULL AND s.winner = 1 AND (g1 = 6 OR (g1 >= 5 AND g1 + 1 - g2 >= 2)) THEN 1
    WHEN more IS NULL AND s.winner = 2 AND (g2 = 6 OR (g2 >= 5 AND g2 + 1 - g1 >= 2)) THEN 2 END AS game_winner
  FROM followed f JOIN set_wins s ON s.match_id = f.match_id AND s.set_number = f.set_number
  WHERE NOT (g1 = 6 AND g2 = 6)
),
faced AS (
  SELECT match_id, set_number, game_number, count(*) AS n
  FROM (SELECT DISTINCT match_id, set_number, game_number, point_number FROM breaks) GROUP BY ALL
)
SELECT match_id, serving_team AS team, count(*) AS service_games,
  count(*) FILTER (WHERE game_winner = serving_team) AS games_held,
  CAST(sum(coalesce(n, 0)) AS BIGINT) AS break_points_faced,
  100.0 * count(*) FILTER (WHERE game_winner = serving_team) / count(*) AS hold_pct
FROM won JOIN servers USING (match_id, set_number, game_number) LEFT JOIN faced USING (match_id, set_number, game_number)
WHERE game_winner IS NOT NULL
GROUP BY match_id, serving_team
"""

WIN_CHANCES_SQL = FLAGGED_POINTS_CTE + """
, sets_so_far AS (
  SELECT match_id, set_number,
    count(*) FILTER (WHERE winner = 1) OVER w AS w1, count(*) FILTER (WHERE winner = 2) OVER w AS w2
  FROM set_wins WHERE set_number IS NOT NULL WINDOW w AS (PARTITION BY match_id ORDER BY set_number)
),
decided AS (
  SELECT match_id, arg_min(CASE WHEN w1 >= 2 THEN 1 ELSE 2 END, set_number) AS match_winner
  FROM sets_so_far WHERE w1 >= 2 OR w2 >= 2 GROUP BY match_id
),
seen AS (
  SELECT match_id, 1 AS team, set_score_team_1 AS sets_own, set_score_team_2 AS sets_other, g1 AS games_own, g2 AS games_other
  FROM flagged WHERE g1 IS NOT NULL AND g2 IS NOT NULL
  UNION
  SELECT match_id, 2, set_score_team_2, set_score_team_1, g2, g1 FROM flagged WHERE g1 IS NOT NULL AND g2 IS NOT NULL
)
SELECT sets_own, sets_other, games_own, games_other, count(*) AS cases,
  count(*) FILTER (WHERE team = match_winner) AS wins, 100.0 * count(*) FILTER (WHERE team = match_winner) / count(*) AS win_pct
FROM seen JOIN decided USING (match_id) GROUP BY ALL
"""
