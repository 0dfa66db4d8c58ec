-- Per stored table kind and session: season, event, session type, latest fetch and fetch count.
WITH t AS (
  SELECT 'laps' AS kind, session_key, year, event_slug, session, collected_at FROM laps
  UNION ALL SELECT 'weather', session_key, year, event_slug, session, collected_at FROM weather
  UNION ALL SELECT 'results', session_key, year, event_slug, session, collected_at FROM session_results
  UNION ALL SELECT 'drivers', session_key, year, event_slug, session, collected_at FROM session_drivers
)
SELECT kind, session_key, any_value(year) AS year, any_value(event_slug) AS event_slug,
       any_value(session) AS session, max(collected_at) AS collected_at,
       count(DISTINCT collected_at) AS fetches
FROM t GROUP BY kind, session_key
