-- The kept laps once every row has streamed in: the latest fetch of each session, each lap once.
WITH ll AS (
  SELECT session_key, max(collected_at) AS collected_at FROM laps GROUP BY session_key
)
SELECT DISTINCT l.session_key, l.DriverNumber AS driver_number, l.LapNumber AS lap_number,
       l.LapTime AS lap_time_ns, l.Deleted AS deleted, l.collected_at
FROM laps l JOIN ll USING (session_key, collected_at)
