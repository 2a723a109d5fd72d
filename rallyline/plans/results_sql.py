"""Reference SQL (DuckDB dialect) for results told from the recorded points."""

from rallyline.plans.matches_sql import DEDUP_MATCH_ROWS_SQL
from rallyline.plans.scoring_sql import MATCH_RESULTS_SQL, SET_CLOSING_SCORES_SQL, SET_RESULTS_SQL

RESTORED_RESULTS_SQL = f"""
WITH closed AS (
  SELECT match_id, set_number, winner, games_team_1 AS a, games_team_2 AS b
  FROM ({SET_CLOSING_SCORES_SQL}) JOIN ({SET_RESULTS_SQL}) USING (match_id, set_number)
),
ended AS (
  SELECT match_id, set_number,
    a + (winner = 1 AND (a = 6 OR (a >= 5 AND a + 1 >= b + 2)))::INT || '-' || b + (winner = 2 AND (b = 6 OR (b >= 5 AND b + 1 >= a + 2)))::INT AS line
  FROM closed
),
scores AS (
  SELECT match_id, CASE WHEN count(*) = count(line) THEN string_agg(line, ' ' ORDER BY set_number) END AS told FROM ended GROUP BY match_id
),
results AS (SELECT match_id, CASE WHEN winner > 0 THEN 'team_' || winner END AS won FROM ({MATCH_RESULTS_SQL}))
SELECT id, CASE WHEN coalesce(score, 'withheld') = 'withheld' THEN told ELSE score END AS score,
  CASE WHEN coalesce(winner, 'withheld') = 'withheld' THEN won ELSE winner END AS winner,
  (coalesce(score, 'withheld') = 'withheld' AND told IS NOT NULL) OR (coalesce(winner, 'withheld') = 'withheld' AND won IS NOT NULL) AS restored
FROM ({DEDUP_MATCH_ROWS_SQL}) LEFT JOIN scores ON scores.match_id = id LEFT JOIN results ON results.match_id = id
"""
