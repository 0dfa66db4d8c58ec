-- Most frequent compound and track status of each driver's race, ties to the smallest value.
WITH ll AS (
  SELECT session_key, max(collected_at) AS collected_at FROM laps GROUP BY session_key
), cur AS (
  SELECT DISTINCT l.* FROM laps l JOIN ll USING (session_key, collected_at) WHERE l.session = 'r'
), drivers AS (
  SELECT DISTINCT session_key, DriverNumber FROM cur
), cc AS (
  SELECT session_key, DriverNumber, Compound AS v, count(*) AS n FROM cur
  WHERE Compound IS NOT NULL GROUP BY session_key, DriverNumber, Compound
), c AS (
  SELECT session_key, DriverNumber, v FROM cc
  QUALIFY row_number() OVER (PARTITION BY session_key, DriverNumber ORDER BY n DESC, v ASC) = 1
), tc AS (
  SELECT session_key, DriverNumber, TrackStatus AS v, count(*) AS n FROM cur
  WHERE TrackStatus IS NOT NULL GROUP BY session_key, DriverNumber, TrackStatus
), t AS (
  SELECT session_key, DriverNumber, v FROM tc
  QUALIFY row_number() OVER (PARTITION BY session_key, DriverNumber ORDER BY n DESC, v ASC) = 1
)
SELECT d.session_key, d.DriverNumber AS driver_number, c.v AS compound_mode, t.v AS track_status_mode
FROM drivers d LEFT JOIN c USING (session_key, DriverNumber) LEFT JOIN t USING (session_key, DriverNumber)
