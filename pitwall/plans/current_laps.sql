-- Latest fetch of every session's laps, each exact repeat once.
WITH latest AS (
  SELECT session_key, max(collected_at) AS collected_at FROM laps GROUP BY session_key
), cur AS (
  SELECT DISTINCT l.* FROM laps l JOIN latest USING (session_key, collected_at)
)
SELECT session_key, DriverNumber AS driver_number, LapNumber AS lap_number,
       LapTime AS lap_time_ns, Deleted AS deleted, DeletedReason AS deleted_reason, collected_at
FROM cur
