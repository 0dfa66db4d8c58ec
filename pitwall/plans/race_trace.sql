-- On every race lap, each driver's gap to the leader and to the car ahead, by the session clock.
WITH cur AS (
  SELECT DISTINCT session_key, DriverNumber, LapNumber, Time
  FROM laps JOIN (SELECT session_key, max(collected_at) AS collected_at FROM laps GROUP BY session_key) USING (session_key, collected_at)
  WHERE session = 'r' AND Time IS NOT NULL
)
SELECT session_key, CAST(LapNumber AS INTEGER) AS lap_number, DriverNumber AS driver_number, CAST(row_number() OVER lap AS INTEGER) AS place,
       (Time - first_value(Time) OVER lap) / 1e6 AS gap_to_leader_ms, (Time - lag(Time) OVER lap) / 1e6 AS gap_to_ahead_ms
FROM cur WINDOW lap AS (PARTITION BY session_key, LapNumber ORDER BY Time, DriverNumber)
