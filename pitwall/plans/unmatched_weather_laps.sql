-- Laps per session without a weather match in the as-of join, by cause.
WITH ll AS (
  SELECT session_key, max(collected_at) AS collected_at FROM laps GROUP BY session_key
), cur AS (
  SELECT DISTINCT l.* FROM laps l JOIN ll USING (session_key, collected_at)
), wl AS (
  SELECT session_key, max(collected_at) AS collected_at FROM weather GROUP BY session_key
), cw AS (
  SELECT DISTINCT w.* FROM weather w JOIN wl USING (session_key, collected_at)
), firsts AS (
  SELECT session_key, min(Time) AS first_time FROM cw WHERE Time IS NOT NULL GROUP BY session_key
), counts AS (
  SELECT c.session_key, count(*) AS laps,
         count(CASE WHEN c.Time IS NULL THEN 1 END) AS null_time,
         count(CASE WHEN c.Time IS NOT NULL AND f.first_time IS NULL THEN 1 END) AS no_weather,
         count(CASE WHEN c.Time < f.first_time THEN 1 END) AS before_first
  FROM cur c LEFT JOIN firsts f USING (session_key) GROUP BY c.session_key
)
SELECT session_key, laps, null_time, no_weather, before_first,
       laps - null_time - no_weather - before_first AS matched
FROM counts
