"""Reference SQL (DuckDB dialect) for the API-response jobs, over a ``feed_files`` view."""

# Bodies that parse as one JSON object (white space around it allowed).
_OBJECTS = """
objects AS (
  SELECT file_id, endpoint, body FROM feed_files
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
)"""

VALIDATE_PAYLOADS_SQL = """
WITH checked AS (
  SELECT f.file_id, f.endpoint,
    CASE WHEN f.body IS NULL THEN 'null_body'
         WHEN o.file_id IS NULL THEN 'not_json'
         WHEN f.endpoint = 'matches' AND NOT (list_contains(json_keys(o.body), 'data') OR list_contains(json_keys(o.body), 'matches')) THEN 'missing_key'
         WHEN f.endpoint = 'players' AND NOT list_contains(json_keys(o.body), 'data') THEN 'missing_key'
         WHEN f.endpoint = 'live' AND NOT list_contains(json_keys(o.body), 'sets') THEN 'missing_key'
    END AS reason
  FROM feed_files f
  LEFT JOIN (SELECT file_id, body FROM feed_files
             WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT') o ON o.file_id = f.file_id
)
SELECT file_id, endpoint, reason IS NULL AS valid, reason FROM checked
"""

# Elements of the array under 'data', else 'matches', of good match responses.
_MATCH_ELEMENTS = "WITH" + _OBJECTS + """,
arrays AS (
  SELECT file_id,
    CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data')
         WHEN json_type(body, '$.matches') = 'ARRAY' THEN json_extract(body, '$.matches') END AS a
  FROM objects WHERE endpoint = 'matches'
),
elements AS (
  SELECT file_id, CAST(generate_subscripts(json_extract(a, '$[*]'), 1) - 1 AS INTEGER) AS pos,
    unnest(json_extract(a, '$[*]')) AS e
  FROM arrays WHERE a IS NOT NULL
)"""

INGEST_API_RESPONSES_SQL = _MATCH_ELEMENTS + """
SELECT file_id, pos, TRY_CAST(json_extract(e, '$.id') AS BIGINT) AS id,
  json_extract_string(e, '$.played_at') AS played_at, json_extract_string(e, '$.category') AS category,
  json_extract_string(e, '$.round_name') AS round_name, json_extract_string(e, '$.status') AS status,
  json_extract_string(e, '$.duration') AS duration,
  json_extract_string(e, '$.connections.tournament') AS connections_tournament
FROM elements
"""

UNPACK_MATCH_ENVELOPES_SQL = _MATCH_ELEMENTS + """,
entries AS (
  SELECT file_id, pos, e, 1 AS team, CAST(generate_subscripts(json_extract(e, '$.players.team_1[*]'), 1) - 1 AS INTEGER) AS slot,
    unnest(json_extract(e, '$.players.team_1[*]')) AS p
  FROM elements
  UNION ALL
  SELECT file_id, pos, e, 2 AS team, CAST(generate_subscripts(json_extract(e, '$.players.team_2[*]'), 1) - 1 AS INTEGER) AS slot,
    unnest(json_extract(e, '$.players.team_2[*]')) AS p
  FROM elements
),
with_empty AS (
  SELECT file_id, pos, e, team, slot, p FROM entries
  UNION ALL
  SELECT file_id, pos, e, NULL, NULL, NULL FROM elements el
  WHERE NOT EXISTS (SELECT 1 FROM entries x WHERE x.file_id = el.file_id AND x.pos = el.pos)
)
SELECT file_id, pos, TRY_CAST(json_extract(e, '$.id') AS BIGINT) AS id, json_extract_string(e, '$.status') AS status,
  team, slot, TRY_CAST(json_extract(p, '$.id') AS BIGINT) AS player_id, json_extract_string(p, '$.self') AS player_self,
  json_extract_string(p, '$.name') AS player_name, json_extract_string(p, '$.side') AS player_side,
  json_extract_string(p, '$.connections.pair') AS player_pair
FROM with_empty
"""

UNPACK_SCORE_DOCUMENTS_SQL = "WITH" + _OBJECTS + """
SELECT file_id, TRY_CAST(json_extract(body, '$.id') AS BIGINT) AS id,
  CAST(json_array_length(body, '$.sets') AS INTEGER) AS set_count,
  CAST(coalesce(list_sum(list_transform(json_extract(body, '$.sets[*]'),
       lambda s: coalesce(json_array_length(s, '$.games'), 0))), 0) AS BIGINT) AS game_count,
  CAST(coalesce(list_sum(list_transform(json_extract(body, '$.sets[*].games[*]'),
       lambda g: coalesce(json_array_length(g, '$.points'), 0))), 0) AS BIGINT) AS point_count
FROM objects WHERE endpoint = 'live' AND json_type(body, '$.sets') = 'ARRAY'
"""

LOAD_PLAYERS_SQL = "WITH" + _OBJECTS + """,
elements AS (
  SELECT file_id, unnest(json_extract(body, '$.data[*]')) AS e
  FROM objects WHERE endpoint = 'players' AND json_type(body, '$.data') = 'ARRAY'
)
SELECT TRY_CAST(json_extract(e, '$.id') AS BIGINT) AS id, json_extract_string(e, '$.self') AS self,
  json_extract_string(e, '$.name') AS name, json_extract_string(e, '$.side') AS side,
  json_extract_string(e, '$.connections.pair') AS connections_pair
FROM elements
"""
