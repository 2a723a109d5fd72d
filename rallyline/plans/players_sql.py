"""Reference SQL (DuckDB dialect) for the player reports, over a ``player_docs`` view."""

PLAYER_DIRECTORY_SQL = """
SELECT id, self, name, side, connections.pair AS pair, landed_at, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, name DESC NULLS LAST, side DESC NULLS LAST,
                                 self DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY id) AS versions
  FROM player_docs
) WHERE rn = 1
"""

PLAYER_SIDE_CHANGES_SQL = """
WITH s AS (SELECT id, landed_at, lower(trim(side)) AS side FROM player_docs WHERE side IS NOT NULL),
counted AS (SELECT id, count(DISTINCT side) AS side_values FROM s GROUP BY id HAVING count(DISTINCT side) >= 2),
firsts AS (SELECT id, side FROM (SELECT id, side, row_number() OVER (PARTITION BY id ORDER BY landed_at ASC, side DESC) AS rn
           FROM s) WHERE rn = 1),
lasts AS (SELECT id, side FROM (SELECT id, side, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, side DESC) AS rn
          FROM s) WHERE rn = 1)
SELECT c.id, f.side AS first_side, l.side AS last_side, c.side_values
FROM counted c JOIN firsts f USING (id) JOIN lasts l USING (id)
"""

PLAYER_HISTORY_SQL = """
WITH landed AS (
  SELECT id, landed_at, self, name, side, connections.pair AS pair FROM player_docs
  QUALIFY row_number() OVER (PARTITION BY id, landed_at ORDER BY name DESC NULLS LAST, side DESC NULLS LAST,
                             self DESC NULLS LAST, connections.pair DESC NULLS LAST) = 1
),
marked AS (
  SELECT *, row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w OR side IS DISTINCT FROM lag(side) OVER w
    OR self IS DISTINCT FROM lag(self) OVER w OR pair IS DISTINCT FROM lag(pair) OVER w AS starts
  FROM landed WINDOW w AS (PARTITION BY id ORDER BY landed_at)
)
SELECT id, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to, lead(landed_at) OVER w IS NULL AS is_current,
  self, name, side, pair
FROM marked WHERE starts WINDOW w AS (PARTITION BY id ORDER BY landed_at)
"""

MATCH_DAY_PLAYERS_SQL = f"""
WITH latest AS (
  SELECT id, TRY_CAST(played_at AS DATE) AS day, players FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, source_file DESC) AS rn FROM match_docs
  ) WHERE rn = 1 AND regexp_full_match(played_at, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(played_at AS DATE) IS NOT NULL
),
entries AS (
  SELECT id, day, 1 AS team, unnest(players.team_1).id AS player_id FROM latest
  UNION
  SELECT id, day, 2, unnest(players.team_2).id FROM latest
),
versions AS ({PLAYER_HISTORY_SQL})
SELECT e.id AS match_id, team, player_id, day AS played_at, name, side, pair, valid_from
FROM entries e LEFT JOIN versions v
  ON v.id = player_id AND valid_from <= day::TIMESTAMP AT TIME ZONE 'UTC' AND (valid_to IS NULL OR valid_to > day::TIMESTAMP AT TIME ZONE 'UTC')
WHERE player_id IS NOT NULL
"""
