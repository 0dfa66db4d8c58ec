-- Rows stored per kind and kept session: current rows of official-event sessions that have laps.
WITH events AS (
  SELECT DISTINCT series, year, regexp_replace(lower(EventName), '[ /-]', '_', 'g') AS event_slug
  FROM race_calendar
  WHERE EventFormat = 'conventional' AND EventName LIKE '%Grand Prix%'
    AND lower(EventName) NOT LIKE '%testing%' AND lower(EventName) NOT LIKE '%sprint%'
), kept AS (
  SELECT DISTINCT l.session_key FROM laps l JOIN events e USING (series, year, event_slug)
)
  SELECT 'laps' AS kind, session_key, series, year, event_slug, session, count(*) AS rows
  FROM (SELECT DISTINCT t.* FROM laps t
        JOIN (SELECT session_key, max(collected_at) AS collected_at FROM laps GROUP BY session_key)
        USING (session_key, collected_at)
        WHERE t.session_key IN (SELECT session_key FROM kept))
  GROUP BY session_key, series, year, event_slug, session
UNION ALL
  SELECT 'weather' AS kind, session_key, series, year, event_slug, session, count(*) AS rows
  FROM (SELECT DISTINCT t.* FROM weather t
        JOIN (SELECT session_key, max(collected_at) AS collected_at FROM weather GROUP BY session_key)
        USING (session_key, collected_at)
        WHERE t.session_key IN (SELECT session_key FROM kept))
  GROUP BY session_key, series, year, event_slug, session
UNION ALL
  SELECT 'results' AS kind, session_key, series, year, event_slug, session, count(*) AS rows
  FROM (SELECT DISTINCT t.* FROM session_results t
        JOIN (SELECT session_key, max(collected_at) AS collected_at FROM session_results GROUP BY session_key)
        USING (session_key, collected_at)
        WHERE t.session_key IN (SELECT session_key FROM kept))
  GROUP BY session_key, series, year, event_slug, session
UNION ALL
  SELECT 'drivers' AS kind, session_key, series, year, event_slug, session, count(*) AS rows
  FROM (SELECT DISTINCT t.* FROM session_drivers t
        JOIN (SELECT session_key, max(collected_at) AS collected_at FROM session_drivers GROUP BY session_key)
        USING (session_key, collected_at)
        WHERE t.session_key IN (SELECT session_key FROM kept))
  GROUP BY session_key, series, year, event_slug, session
