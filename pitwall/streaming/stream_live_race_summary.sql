-- The live race summary once every lap has streamed in.
-- NaN is found by its text: a NaN test on a column can be folded away by Parquet statistics.
WITH ll AS (
  SELECT session_key, max(collected_at) AS collected_at FROM laps GROUP BY session_key
), cur AS (
  SELECT DISTINCT l.* FROM laps l JOIN ll USING (session_key, collected_at) WHERE l.session = 'r'
), lastpos AS (
  SELECT session_key, DriverNumber, CAST(Position AS INTEGER) AS last_position FROM cur
  WHERE Position IS NOT NULL AND CAST(Position AS VARCHAR) NOT LIKE '%nan'
  QUALIFY row_number() OVER (PARTITION BY session_key, DriverNumber ORDER BY LapNumber DESC) = 1
)
SELECT c.session_key, c.DriverNumber AS driver_number, count(DISTINCT c.LapNumber) AS laps_completed,
       min(CASE WHEN c.Deleted IS NOT TRUE THEN c.LapTime END) / 1e6 AS best_lap_ms,
       any_value(p.last_position) AS last_position, CAST(max(c.LapNumber) AS INTEGER) AS last_lap
FROM cur c LEFT JOIN lastpos p USING (session_key, DriverNumber)
GROUP BY c.session_key, c.DriverNumber
