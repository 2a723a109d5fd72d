"""Reference SQL (DuckDB dialect) for meetings of pairs, over ``match_docs`` and ``score_docs`` views."""

HEAD_TO_HEAD_SQL = r"""
WITH latest AS (
  SELECT * FROM match_docs
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, source_file DESC) = 1
),
scores AS (
  SELECT * FROM score_docs WHERE sets IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, source_file DESC) = 1
),
ends AS (
  SELECT id, k, string_split(st.games[-1].game_score, '-') AS g, string_split_regex(st.games[-1].points[-1], '[:\-]') AS p
  FROM (SELECT id, generate_subscripts(sets, 1) AS k, unnest(sets) AS st FROM scores)
),
numbers AS (
  SELECT id, k, TRY_CAST(trim(g[1]) AS INTEGER) AS g1, TRY_CAST(trim(g[2]) AS INTEGER) AS g2,
    TRY_CAST(trim(p[1]) AS INTEGER) AS t1, TRY_CAST(trim(p[2]) AS INTEGER) AS t2
  FROM ends
),
running AS (
  SELECT id, k, count(*) FILTER (WHERE g1 > g2 OR (g1 = g2 AND t1 > t2)) OVER w AS w1,
    count(*) FILTER (WHERE g2 > g1 OR (g1 = g2 AND t2 > t1)) OVER w AS w2
  FROM numbers WINDOW w AS (PARTITION BY id ORDER BY k)
),
decided AS (
  SELECT id, arg_min(CASE WHEN w1 >= 2 THEN 1 ELSE 2 END, k) AS match_winner FROM running WHERE w1 >= 2 OR w2 >= 2 GROUP BY id
),
m AS (
  SELECT l.id, CAST(try_strptime(played_at, '%Y-%m-%d') AS DATE) AS played_at,
    players['team_1'][1].connections.pair AS pair_1, players['team_2'][1].connections.pair AS pair_2, match_winner
  FROM latest l LEFT JOIN decided USING (id)
),
n AS (
  SELECT *, CASE match_winner WHEN 1 THEN pair_1 WHEN 2 THEN pair_2 END AS won_by
  FROM m WHERE played_at IS NOT NULL AND pair_1 <> pair_2
)
SELECT a.id, a.played_at, a.pair_1, a.pair_2, count(b.id) AS meetings,
  count(*) FILTER (WHERE b.won_by = a.pair_1) AS pair_1_wins, count(*) FILTER (WHERE b.won_by = a.pair_2) AS pair_2_wins,
  max(b.played_at) AS last_meeting
FROM n a LEFT JOIN n b ON b.played_at < a.played_at
  AND least(a.pair_1, a.pair_2) = least(b.pair_1, b.pair_2) AND greatest(a.pair_1, a.pair_2) = greatest(b.pair_1, b.pair_2)
GROUP BY a.id, a.played_at, a.pair_1, a.pair_2
"""
