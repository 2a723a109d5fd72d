"""Reference SQL (DuckDB dialect) for the landed-document jobs, over ``match_docs`` and ``score_docs`` views."""

from rallyline.plans.matches_sql import MINUTES, PLAY_DATE
from rallyline.plans.scoring_sql import FLAGGED_POINTS_CTE

# 0-based position of the player on a side: last declared match, else a fixed position.
_SIDE_INDEX = """CASE WHEN {t} IS NULL THEN NULL ELSE coalesce(
    list_max(list_filter(range(len({t})), lambda i: lower({t}[i + 1].side) = '{side}')), {fallback}) END"""


def _side_name(team: str, side: str, fallback: int) -> str:
    t = f"players['{team}']"
    return f"({t})[{_SIDE_INDEX.format(t=t, side=side, fallback=fallback)} + 1].name"


SIDES = ",\n  ".join(
    f"{_side_name(team, side, fb)} AS {team}_{side}"
    for team in ("team_1", "team_2")
    for side, fb in (("backhand", 0), ("drive", 1))
)

TEAM_SIDES_SQL = f"SELECT id, landed_at, source_file,\n  {SIDES}\nFROM match_docs"

SIDE_CONFLICTS_SQL = f"""
WITH idx AS (
  SELECT id, landed_at, 1 AS team, players['team_1'] AS t,
    {_SIDE_INDEX.format(t="players['team_1']", side='backhand', fallback=0)} AS b,
    {_SIDE_INDEX.format(t="players['team_1']", side='drive', fallback=1)} AS d
  FROM match_docs
  UNION ALL
  SELECT id, landed_at, 2 AS team, players['team_2'] AS t,
    {_SIDE_INDEX.format(t="players['team_2']", side='backhand', fallback=0)} AS b,
    {_SIDE_INDEX.format(t="players['team_2']", side='drive', fallback=1)} AS d
  FROM match_docs
)
SELECT id, landed_at, team, t[b + 1].name AS player_name
FROM idx WHERE b = d AND t[b + 1].name IS NOT NULL
"""

FLATTEN_MATCH_DOCS_SQL = """
SELECT id, self, name, url, category, round, round_name, index, played_at, schedule_label, court, court_order,
  status, score, winner, started_time, duration,
  connections.tournament AS connections_tournament, connections.head2head AS connections_head2head,
  connections.stats AS connections_stats, connections.live AS connections_live,
  connections.prev AS connections_prev, connections.video AS connections_video,
  landed_at, source_file
FROM match_docs
"""

# One row per point string of every score document in {src}.
_EXPLODE = """
s AS (SELECT id, landed_at, source_file, unnest(sets) AS st FROM {src}),
g AS (SELECT id, landed_at, source_file, st.set_number AS set_number, unnest(st.games) AS gm FROM s),
p AS (
  SELECT id AS match_id, landed_at, source_file, set_number, gm.game_number AS game_number,
    gm.game_score AS game_score_start,
    CAST(generate_subscripts(gm.points, 1) AS INTEGER) AS point_number, unnest(gm.points) AS point_score_start
  FROM g
)"""

EXPLODE_POINTS_SQL = "WITH" + _EXPLODE.format(src="score_docs") + """
SELECT match_id, landed_at, set_number, game_number, game_score_start, point_number, point_score_start FROM p
"""

_LATEST_USABLE = """
latest_usable AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, source_file DESC) AS rn
    FROM score_docs WHERE sets IS NOT NULL) WHERE rn = 1
),
loaded AS (
  SELECT * FROM latest_usable WHERE id IN (SELECT id FROM match_docs)
)"""

BRONZE_POINT_ROWS_SQL = "WITH" + _LATEST_USABLE + "," + _EXPLODE.format(src="loaded") + """
SELECT match_id, set_number, game_number, game_score_start, point_number, point_score_start FROM p
"""

UNION_POINT_BATCHES_SQL = "WITH" + _EXPLODE.format(src="score_docs") + """
SELECT match_id, set_number, game_number, game_score_start, point_number, point_score_start FROM point_rows
UNION ALL
SELECT match_id, set_number, game_number, game_score_start, point_number, point_score_start FROM p
"""

LATEST_SCORE_DOCS_SQL = """
SELECT id, landed_at, source_file, CAST(len(sets) AS INTEGER) AS set_count, doc_count FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, source_file DESC) AS rn,
    count(*) OVER (PARTITION BY id) AS doc_count
  FROM score_docs) WHERE rn = 1
"""

_LATEST_MATCH = """
latest_match AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, source_file DESC) AS rn
    FROM match_docs) WHERE rn = 1
)"""

MISSING_SCORE_DOCS_SQL = "WITH" + _LATEST_MATCH + """
SELECT id, played_at, id IN (SELECT id FROM score_docs) AS has_any_doc
FROM latest_match
WHERE id NOT IN (SELECT id FROM score_docs WHERE sets IS NOT NULL)
"""

ORPHAN_SCORE_DOCS_SQL = """
SELECT id, count(*) AS doc_count, min(landed_at) AS first_landed_at
FROM score_docs WHERE id NOT IN (SELECT id FROM match_docs) GROUP BY id
"""

BRONZE_INGEST_SQL = f"""
SELECT id, played_at, category, round_name,
  {SIDES},
  score, winner, duration
FROM match_docs WHERE id IN (SELECT id FROM score_docs WHERE sets IS NOT NULL)
"""

FULL_REFRESH_SQL = (
    FLAGGED_POINTS_CTE.replace("FROM point_rows", "FROM bronze_points")
    .replace(
        "WITH",
        "WITH"
        + _LATEST_USABLE
        + ","
        + _EXPLODE.format(src="loaded")
        + """,
bronze_points AS (
  SELECT match_id, set_number, game_number, game_score_start, point_number, point_score_start,
    TIMESTAMP '2000-01-01' AS created_at FROM p
),""",
        1,
    )
    + """
SELECT match_id, set_number, game_number, point_number,
  set_score_team_1, set_score_team_2, g1 AS game_score_team_1, g2 AS game_score_team_2,
  p1 AS point_score_team_1, p2 AS point_score_team_2,
  is_tiebreak, is_deuce, is_game_point, is_set_point, is_match_point
FROM flagged
"""
)

LIVE_SCOREBOARD_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, source_file DESC) AS rn
    FROM score_docs WHERE sets IS NOT NULL AND len(sets) > 0) WHERE rn = 1
)
SELECT id, landed_at, sets[-1].set_number AS set_number, sets[-1].games[-1].game_number AS game_number,
  sets[-1].games[-1].game_score AS game_score, sets[-1].games[-1].points[-1] AS point_score,
  CAST(len(sets) AS INTEGER) AS sets_listed
FROM latest
"""

DOC_VERSIONS_SQL = """
WITH ordered AS (
  SELECT id, status,
    row_number() OVER (PARTITION BY id ORDER BY landed_at ASC, source_file DESC, status DESC NULLS LAST) AS first_rn,
    row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, source_file DESC, status DESC NULLS LAST) AS last_rn
  FROM match_docs
), counts AS (
  SELECT id, count(*) AS versions FROM match_docs GROUP BY id
), distinct_docs AS (
  SELECT id, count(*) AS distinct_versions FROM (
    SELECT DISTINCT id, self, name, url, category, round, round_name, index, played_at, schedule_label, court,
      court_order, status, score, winner, started_time, duration, players, connections FROM match_docs)
  GROUP BY id
)
SELECT c.id, c.versions, d.distinct_versions, f.status AS first_status, l.status AS last_status,
  f.status IS DISTINCT FROM l.status AS status_changed
FROM counts c JOIN distinct_docs d USING (id)
JOIN ordered f ON f.id = c.id AND f.first_rn = 1
JOIN ordered l ON l.id = c.id AND l.last_rn = 1
"""

LATE_ARRIVALS_SQL = r"""
WITH d AS (
  SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landed_date,
    CAST(CAST(timezone('UTC', landed_at) AS DATE) - CAST(try_strptime(played_at, '%Y-%m-%d') AS DATE) AS INTEGER) AS lag
  FROM match_docs WHERE regexp_full_match(played_at, '\d{4}-\d{2}-\d{2}') AND try_strptime(played_at, '%Y-%m-%d') IS NOT NULL
)
SELECT landed_date, count(*) AS docs, count(*) FILTER (WHERE lag > 2) AS late_docs, max(lag) AS max_lag_days
FROM d GROUP BY landed_date
"""

YESTERDAYS_MATCHES_SQL = """
SELECT id, played_at, category, status, landed_at, source_file FROM match_docs WHERE played_at = '2026-12-14'
"""

APPROX_DISTINCT_PLAYERS_EXACT_SQL = "WITH" + _LATEST_MATCH + """
SELECT category, count(DISTINCT pid) AS distinct_players, count(DISTINCT id) AS matches FROM (
  SELECT category, id, unnest(list_concat(coalesce(players['team_1'], []), coalesce(players['team_2'], []))).id AS pid
  FROM latest_match WHERE category IS NOT NULL
  UNION ALL
  SELECT category, id, NULL AS pid FROM latest_match WHERE category IS NOT NULL
) GROUP BY category
"""

PLAYER_MATCH_COUNTS_SQL = "WITH" + _LATEST_MATCH + """,
teams AS (
  SELECT id AS match_id, list_distinct(list_filter([x.id FOR x IN players['team_1']], lambda v: v IS NOT NULL)) AS m
  FROM latest_match
  UNION ALL
  SELECT id, list_distinct(list_filter([x.id FOR x IN players['team_2']], lambda v: v IS NOT NULL)) FROM latest_match
),
appearances AS (SELECT match_id, m, unnest(m) AS player_id FROM teams),
partners AS (SELECT player_id, unnest(list_filter(m, lambda v: v <> player_id)) AS partner FROM appearances)
SELECT a.player_id, count(DISTINCT a.match_id) AS match_count,
  coalesce((SELECT count(DISTINCT partner) FROM partners p WHERE p.player_id = a.player_id), 0) AS partner_count
FROM appearances a GROUP BY a.player_id
"""

PAIR_RECORDS_SQL = "WITH" + _LATEST_MATCH + "," + _LATEST_USABLE + r""",
set_ends AS (
  SELECT id, st.games[-1].game_score AS gs, st.games[-1].points[-1] AS pt
  FROM (SELECT id, unnest(sets) AS st FROM latest_usable)
),
wins AS (
  SELECT id,
    count(*) FILTER (WHERE w = 1) AS w1, count(*) FILTER (WHERE w = 2) AS w2
  FROM (
    SELECT id, CASE WHEN g1 > g2 OR (g1 = g2 AND t1 > t2) THEN 1 WHEN g2 > g1 OR (g1 = g2 AND t2 > t1) THEN 2 ELSE 0 END AS w
    FROM (SELECT id,
      TRY_CAST(regexp_extract(string_split(gs, '-')[1], '^\s*(\d+)\s*$', 1) AS INTEGER) AS g1,
      TRY_CAST(regexp_extract(string_split(gs, '-')[2], '^\s*(\d+)\s*$', 1) AS INTEGER) AS g2,
      TRY_CAST(regexp_extract(string_split_regex(pt, '[:\-]')[1], '^\s*(\d+)\s*$', 1) AS INTEGER) AS t1,
      TRY_CAST(regexp_extract(string_split_regex(pt, '[:\-]')[2], '^\s*(\d+)\s*$', 1) AS INTEGER) AS t2
      FROM set_ends))
  GROUP BY id
),
sides AS (
  SELECT m.id, players['team_1'][1].connections.pair AS pair, w.w1 AS won FROM latest_match m LEFT JOIN wins w USING (id)
  UNION ALL
  SELECT m.id, players['team_2'][1].connections.pair AS pair, w.w2 AS won FROM latest_match m LEFT JOIN wins w USING (id)
)
SELECT pair, count(DISTINCT id) AS match_count, coalesce(sum(won), 0) AS sets_won
FROM sides WHERE pair IS NOT NULL GROUP BY pair
"""

PLAYER_CATEGORY_RECORDS_SQL = "WITH" + _LATEST_MATCH + "," + _LATEST_USABLE + r""",
set_ends AS (
  SELECT id, CAST(generate_subscripts(sets, 1) AS INTEGER) AS k, unnest(sets) AS st FROM latest_usable
),
set_wins_doc AS (
  SELECT id, k,
    CASE WHEN g1 > g2 OR (g1 = g2 AND t1 > t2) THEN 1 WHEN g2 > g1 OR (g1 = g2 AND t2 > t1) THEN 2 ELSE 0 END AS w
  FROM (SELECT id, k,
    TRY_CAST(regexp_extract(string_split(st.games[-1].game_score, '-')[1], '^\s*(\d+)\s*$', 1) AS INTEGER) AS g1,
    TRY_CAST(regexp_extract(string_split(st.games[-1].game_score, '-')[2], '^\s*(\d+)\s*$', 1) AS INTEGER) AS g2,
    TRY_CAST(regexp_extract(string_split_regex(st.games[-1].points[-1], '[:\-]')[1], '^\s*(\d+)\s*$', 1) AS INTEGER) AS t1,
    TRY_CAST(regexp_extract(string_split_regex(st.games[-1].points[-1], '[:\-]')[2], '^\s*(\d+)\s*$', 1) AS INTEGER) AS t2
    FROM set_ends)
),
running AS (
  SELECT id, k, w,
    sum(CASE WHEN w = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY k) AS r1,
    sum(CASE WHEN w = 2 THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY k) AS r2
  FROM set_wins_doc
),
results AS (
  SELECT id, count(*) FILTER (WHERE w = 1) AS won_1, count(*) FILTER (WHERE w = 2) AS won_2,
    min(k) FILTER (WHERE r1 >= 2) AS reach_1, min(k) FILTER (WHERE r2 >= 2) AS reach_2
  FROM running GROUP BY id
),
teams AS (
  SELECT DISTINCT id, category, 1 AS team, unnest(list_filter([x.id FOR x IN players['team_1']], lambda v: v IS NOT NULL)) AS player_id
  FROM latest_match WHERE category IS NOT NULL
  UNION
  SELECT DISTINCT id, category, 2 AS team, unnest(list_filter([x.id FOR x IN players['team_2']], lambda v: v IS NOT NULL)) AS player_id
  FROM latest_match WHERE category IS NOT NULL
),
per_match AS (
  SELECT t.player_id, t.category, t.id,
    sum(coalesce(CASE WHEN t.team = 1 THEN r.won_1 ELSE r.won_2 END, 0)) AS sets_won,
    bool_or(coalesce(CASE WHEN r.reach_1 IS NOT NULL AND (r.reach_2 IS NULL OR r.reach_1 < r.reach_2) THEN 1
                          WHEN r.reach_2 IS NOT NULL THEN 2 ELSE 0 END = t.team, false)) AS won
  FROM teams t LEFT JOIN results r ON r.id = t.id
  GROUP BY t.player_id, t.category, t.id
)
SELECT player_id, category, count(*) AS matches, CAST(sum(sets_won) AS BIGINT) AS sets_won,
  count(*) FILTER (WHERE won) AS matches_won
FROM per_match GROUP BY player_id, category
"""

# Spark SQL: matches and minutes that each court hosted per tournament day.
COURT_USAGE_SQL = r"""
WITH latest AS (
  SELECT max(struct(landed_at, source_file, court, connections.tournament AS tournament, played_at, duration)) AS d
  FROM match_docs GROUP BY id
),
matches AS (
  SELECT d.tournament, d.court,
    CASE WHEN d.played_at RLIKE r'^\d{4}-\d{2}-\d{2}$' THEN try_to_date(d.played_at, 'yyyy-MM-dd') END AS played_at,
    CAST(60 * try_cast(regexp_extract(get(split(d.duration, ':'), 0), r'^\s*(\d+)\s*$', 1) AS INT)
         + try_cast(regexp_extract(get(split(d.duration, ':'), 1), r'^\s*(\d+)\s*$', 1) AS INT) AS DOUBLE) AS minutes
  FROM latest
)
SELECT tournament, court, played_at, count(*) AS match_count, sum(minutes) AS court_minutes,
  count_if(minutes IS NULL) AS unknown_durations
FROM matches
WHERE tournament IS NOT NULL AND court IS NOT NULL AND played_at IS NOT NULL
GROUP BY tournament, court, played_at
"""

COURT_USAGE_REFERENCE_SQL = f"""
WITH latest AS (
  SELECT court, connections.tournament AS tournament, {PLAY_DATE} AS play_day, {MINUTES} AS minutes FROM match_docs
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC NULLS LAST, source_file DESC NULLS LAST) = 1
)
SELECT tournament, court, play_day AS played_at, count(*) AS match_count, sum(minutes) AS court_minutes,
  count(*) - count(minutes) AS unknown_durations
FROM latest WHERE tournament IS NOT NULL AND court IS NOT NULL AND play_day IS NOT NULL
GROUP BY tournament, court, play_day
"""
