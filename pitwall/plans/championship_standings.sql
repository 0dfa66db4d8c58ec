-- Points, wins and standing of every driver and team after each race of a season.
WITH cur AS (
  SELECT DISTINCT r.* FROM session_results r
  JOIN (SELECT session_key, max(collected_at) AS collected_at FROM session_results GROUP BY session_key) USING (session_key, collected_at)
  WHERE r.session = 'r'
), starts AS (
  SELECT session_key, min(LapStartDate) AS start FROM laps GROUP BY session_key
), rounds AS (
  SELECT series, year, session_key,
         CAST(row_number() OVER (PARTITION BY series, year ORDER BY start NULLS LAST, event_slug, session_key) AS INTEGER) AS round
  FROM (SELECT DISTINCT series, year, event_slug, session_key FROM cur) LEFT JOIN starts USING (session_key)
), scored AS (
  SELECT round, c.series, c.year, kind, CASE kind WHEN 'driver' THEN DriverNumber ELSE TeamId END AS entrant,
         CASE WHEN CAST(Points AS VARCHAR) LIKE '%nan' THEN 0 ELSE coalesce(Points, 0) END AS points,
         CASE WHEN Position = 1 THEN 1 ELSE 0 END AS win
  FROM cur c JOIN rounds USING (session_key), (VALUES ('driver'), ('team')) k(kind)
), totals AS (
  SELECT r.series, r.year, r.round, r.session_key, s.kind, s.entrant, round(sum(s.points), 2) AS points, CAST(sum(win) AS BIGINT) AS wins
  FROM rounds r JOIN scored s ON s.series = r.series AND s.year = r.year AND s.round <= r.round
  GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY session_key, kind ORDER BY points DESC, wins DESC) AS INTEGER) AS standing FROM totals
