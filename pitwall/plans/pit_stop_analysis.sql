-- Pit stops, mean pit-lane time and compounds in stint order per driver and race.
-- NaN is found by its text: a NaN test on a column can be folded away by Parquet statistics.
WITH ll AS (
  SELECT session_key, max(collected_at) AS collected_at FROM laps GROUP BY session_key
), cur AS (
  SELECT DISTINCT l.* FROM laps l JOIN ll USING (session_key, collected_at) WHERE l.session = 'r'
), stops AS (
  SELECT a.session_key, a.DriverNumber, (b.PitOutTime - a.PitInTime) / 1e6 AS d
  FROM cur a JOIN cur b ON a.session_key = b.session_key AND a.DriverNumber = b.DriverNumber
   AND b.LapNumber = a.LapNumber + 1
  WHERE a.PitInTime IS NOT NULL AND b.PitOutTime IS NOT NULL
), firsts AS (
  SELECT session_key, DriverNumber, Stint, Compound FROM cur
  WHERE Stint IS NOT NULL AND CAST(Stint AS VARCHAR) NOT LIKE '%nan' AND Compound IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_key, DriverNumber, Stint ORDER BY LapNumber) = 1
), comp AS (
  SELECT session_key, DriverNumber, string_agg(Compound, '>' ORDER BY Stint) AS compounds
  FROM firsts GROUP BY session_key, DriverNumber
), base AS (
  SELECT session_key, DriverNumber, count(PitInTime) AS stops FROM cur GROUP BY session_key, DriverNumber
), dur AS (
  SELECT session_key, DriverNumber, avg(d) AS mean_stop_ms FROM stops GROUP BY session_key, DriverNumber
)
SELECT b.session_key, b.DriverNumber AS driver_number, b.stops, d.mean_stop_ms,
       coalesce(c.compounds, '') AS compounds
FROM base b LEFT JOIN dur d USING (session_key, DriverNumber) LEFT JOIN comp c USING (session_key, DriverNumber)
