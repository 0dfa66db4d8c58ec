-- The three fastest valid laps of every session.
WITH ll AS (
  SELECT session_key, max(collected_at) AS collected_at FROM laps GROUP BY session_key
), cur AS (
  SELECT DISTINCT l.* FROM laps l JOIN ll USING (session_key, collected_at)
)
SELECT session_key, CAST(rank AS INTEGER) AS rank, DriverNumber AS driver_number,
       CAST(LapNumber AS INTEGER) AS lap_number, LapTime / 1e6 AS lap_time_ms
FROM (SELECT *, row_number() OVER (PARTITION BY session_key ORDER BY LapTime, DriverNumber, LapNumber) AS rank
      FROM cur WHERE LapTime IS NOT NULL AND Deleted IS NOT TRUE)
WHERE rank <= 3
