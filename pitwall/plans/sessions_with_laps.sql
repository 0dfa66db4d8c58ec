-- Sessions seen in weather, results or driver lists, and whether each has laps.
WITH w AS (SELECT DISTINCT session_key FROM weather),
     r AS (SELECT DISTINCT session_key FROM session_results),
     d AS (SELECT DISTINCT session_key FROM session_drivers),
     l AS (SELECT DISTINCT session_key FROM laps),
     s AS (SELECT session_key FROM w UNION SELECT session_key FROM r UNION SELECT session_key FROM d)
SELECT s.session_key,
       s.session_key IN (SELECT session_key FROM l) AS has_laps,
       s.session_key IN (SELECT session_key FROM w) AS in_weather,
       s.session_key IN (SELECT session_key FROM r) AS in_results,
       s.session_key IN (SELECT session_key FROM d) AS in_drivers
FROM s
