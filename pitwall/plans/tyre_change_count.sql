-- Race laps on a tyre life of one, per driver and race.
WITH ll AS (
  SELECT session_key, max(collected_at) AS collected_at FROM laps GROUP BY session_key
), cur AS (
  SELECT DISTINCT l.* FROM laps l JOIN ll USING (session_key, collected_at) WHERE l.session = 'r'
)
SELECT session_key, DriverNumber AS driver_number, count(*) AS tyre_change_count
FROM cur WHERE TyreLife = 1 GROUP BY session_key, DriverNumber
