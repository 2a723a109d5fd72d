"""Reference SQL (DuckDB dialect) for the final state of the streamed tables."""

from rallyline.plans.documents_sql import SIDES
from rallyline.plans.matches_sql import _DATE, _MINUTES

UPSERT_MATCH_ROWS_SQL = f"""
SELECT id, played_at, category, round_name,
  {SIDES},
  score, winner, duration
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, source_file DESC) AS rn FROM match_docs)
WHERE rn = 1
"""

UPSERT_BRONZE_POINTS_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, source_file DESC) AS rn
                 FROM score_docs WHERE sets IS NOT NULL) WHERE rn = 1
),
s AS (SELECT id, unnest(sets) AS st FROM latest),
g AS (SELECT id, st.set_number AS set_number, unnest(st.games) AS gm FROM s)
SELECT id AS match_id, set_number, gm.game_number AS game_number, gm.game_score AS game_score_start,
  CAST(generate_subscripts(gm.points, 1) AS INTEGER) AS point_number, unnest(gm.points) AS point_score_start
FROM g
"""

STREAM_MATCH_SUMMARY_SQL = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, source_file DESC) AS rn
                 FROM match_docs) WHERE rn = 1
)
SELECT category, d AS played_at, count(*) AS match_count, avg(m) AS avg_duration_minutes
FROM (SELECT category, {_DATE.format(d="played_at")} AS d, {_MINUTES.format(d="duration")} AS m FROM latest)
WHERE category IS NOT NULL AND d IS NOT NULL
GROUP BY category, d
"""

INCREMENTAL_LOAD_SQL = """
SELECT id, played_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, source_file DESC) AS rn FROM match_docs)
WHERE rn = 1
  AND id IN (SELECT id FROM score_docs WHERE sets IS NOT NULL)
  AND id NOT IN (SELECT id FROM match_rows)
"""

OVERDUE_SCORES_SQL = """
WITH known AS (SELECT id, min(landed_at) AS known_at, min(landed_at) + INTERVAL 72 HOUR AS due_at FROM match_docs GROUP BY id),
scored AS (SELECT id, min(landed_at) AS scores_at FROM score_docs WHERE sets IS NOT NULL GROUP BY id),
clock AS (SELECT greatest((SELECT max(landed_at) FROM match_docs), (SELECT max(landed_at) FROM score_docs)) AS now)
SELECT id, known_at, due_at, scores_at FROM known LEFT JOIN scored USING (id), clock
WHERE scores_at > due_at OR (scores_at IS NULL AND due_at < now)
"""
