-- Mean per-stint pit-out minus pit-in time of each driver's race.
WITH ll AS (
  SELECT session_key, max(collected_at) AS collected_at FROM laps GROUP BY session_key
), cur AS (
  SELECT DISTINCT l.* FROM laps l JOIN ll USING (session_key, collected_at) WHERE l.session = 'r'
), st AS (
  SELECT session_key, DriverNumber AS driver_number,
         sum(PitOutTime / 1e6) - sum(PitInTime / 1e6) AS stint_time_ms
  FROM cur GROUP BY session_key, DriverNumber, Stint
)
SELECT session_key, driver_number, avg(stint_time_ms) AS avg_stint_time_ms
FROM st GROUP BY session_key, driver_number
