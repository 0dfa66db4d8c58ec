-- Places gained, lost and net between consecutive positioned laps per driver and race.
-- NaN is found by its text: a NaN test on a column can be folded away by Parquet statistics.
WITH ll AS (
  SELECT session_key, max(collected_at) AS collected_at FROM laps GROUP BY session_key
), cur AS (
  SELECT DISTINCT l.* FROM laps l JOIN ll USING (session_key, collected_at) WHERE l.session = 'r'
), steps AS (
  SELECT session_key, DriverNumber,
         lag(Position) OVER (PARTITION BY session_key, DriverNumber ORDER BY LapNumber) - Position AS up
  FROM cur WHERE Position IS NOT NULL AND CAST(Position AS VARCHAR) NOT LIKE '%nan'
), drivers AS (
  SELECT DISTINCT session_key, DriverNumber FROM cur
), agg AS (
  SELECT session_key, DriverNumber,
         CAST(sum(greatest(up, 0)) AS BIGINT) AS g, CAST(sum(greatest(-up, 0)) AS BIGINT) AS l
  FROM steps GROUP BY session_key, DriverNumber
)
SELECT d.session_key, d.DriverNumber AS driver_number, coalesce(g, 0) AS places_gained,
       coalesce(l, 0) AS places_lost, coalesce(g, 0) - coalesce(l, 0) AS net_change
FROM drivers d LEFT JOIN agg a USING (session_key, DriverNumber)
