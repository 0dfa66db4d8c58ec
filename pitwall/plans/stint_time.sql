-- Pit-out clock total minus pit-in clock total per driver, race and stint, in milliseconds.
WITH ll AS (
  SELECT session_key, max(collected_at) AS collected_at FROM laps GROUP BY session_key
), cur AS (
  SELECT DISTINCT l.* FROM laps l JOIN ll USING (session_key, collected_at) WHERE l.session = 'r'
)
SELECT session_key, DriverNumber AS driver_number, CAST(Stint AS INTEGER) AS stint,
       sum(PitOutTime / 1e6) - sum(PitInTime / 1e6) AS stint_time_ms
FROM cur GROUP BY session_key, DriverNumber, CAST(Stint AS INTEGER)
