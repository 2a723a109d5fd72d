"""Reference SQL (DuckDB dialect) for corrected match values, over ``match_rows`` and ``match_docs`` views."""

from rallyline.plans.documents_sql import SIDES

_FIELDS = ["played_at", "category", "round_name", "team_1_backhand", "team_1_drive", "team_2_backhand", "team_2_drive",
           "score", "winner", "duration"]
_CHANGES = " UNION ALL ".join(
    f"SELECT l.id, '{f}' AS field, l.{f} AS loaded_value, d.{f} AS landed_value, landed_at FROM loaded l"
    f" JOIN landed d ON l.id = d.id AND landed_at > created_at WHERE l.{f} IS DISTINCT FROM d.{f}"
    for f in _FIELDS
)

APPLY_CORRECTIONS_SQL = f"""
WITH loaded AS (
  SELECT * FROM match_rows QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
),
landed AS (
  SELECT id, landed_at, played_at, category, round_name, score, winner, duration, {SIDES} FROM match_docs
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, source_file DESC) = 1
)
{_CHANGES}
"""
