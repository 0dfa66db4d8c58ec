-- Official qualifying sessions and races whose laps, weather, results or driver list are absent or lack drivers.
WITH due AS (
  SELECT DISTINCT series, year, regexp_replace(lower(EventName), '[ /-]', '_', 'g') AS event_slug, session
  FROM race_calendar, (VALUES ('q'), ('r')) s(session)
  WHERE EventFormat = 'conventional' AND EventName LIKE '%Grand Prix%'
    AND lower(EventName) NOT LIKE '%testing%' AND lower(EventName) NOT LIKE '%sprint%'
), stored AS (
  SELECT 'laps' AS kind, series, year, event_slug, session, DriverNumber AS driver FROM laps
  WHERE (session_key, collected_at) IN (SELECT (session_key, max(collected_at)) FROM laps GROUP BY session_key)
  UNION SELECT 'weather', series, year, event_slug, session, NULL FROM weather
  UNION SELECT 'results', series, year, event_slug, session, DriverNumber FROM session_results
  WHERE (session_key, collected_at) IN (SELECT (session_key, max(collected_at)) FROM session_results GROUP BY session_key)
  UNION SELECT 'drivers', series, year, event_slug, session, driver_number FROM session_drivers
  WHERE (session_key, collected_at) IN (SELECT (session_key, max(collected_at)) FROM session_drivers GROUP BY session_key)
), gaps AS (
  SELECT d.*, k.kind,
    NOT EXISTS (FROM stored s WHERE s.kind = k.kind AND s.series = d.series AND s.year = d.year
                AND s.event_slug = d.event_slug AND s.session = d.session) AS absent,
    CASE WHEN k.kind IN ('laps', 'weather') THEN 0 ELSE (
      SELECT count(*) FROM stored l WHERE l.kind = 'laps' AND l.series = d.series AND l.year = d.year
        AND l.event_slug = d.event_slug AND l.session = d.session
        AND (k.kind, l.series, l.year, l.event_slug, l.session, l.driver) NOT IN
            (SELECT (kind, series, year, event_slug, session, driver) FROM stored WHERE kind IN ('results', 'drivers'))) END AS missing_drivers
  FROM due d, (VALUES ('laps'), ('weather'), ('results'), ('drivers')) k(kind)
)
SELECT series, year, event_slug, session, kind, absent, missing_drivers FROM gaps WHERE absent OR missing_drivers > 0
