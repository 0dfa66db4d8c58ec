-- Race laps and mean gap to each race's fastest lap, per series, season and team.
WITH ll AS (
  SELECT session_key, max(collected_at) AS collected_at FROM laps GROUP BY session_key
), cur AS (
  SELECT DISTINCT l.* FROM laps l JOIN ll USING (session_key, collected_at) WHERE l.session = 'r' AND l.LapTime IS NOT NULL
), best AS (
  SELECT session_key, min(LapTime) AS best FROM cur GROUP BY session_key
)
SELECT series, year, Team AS team, count(*) AS laps, avg(100 * (LapTime / best - 1)) AS gap_pct
FROM cur JOIN best USING (session_key) GROUP BY series, year, Team
