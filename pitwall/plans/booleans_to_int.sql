-- The current laps' true/false flags as 1 and 0.
SELECT DISTINCT session_key, DriverNumber AS driver_number, CAST(LapNumber AS INTEGER) AS lap_number, CAST(IsPersonalBest AS INTEGER) AS is_personal_best,
       CAST(FreshTyre AS INTEGER) AS fresh_tyre, CAST(Deleted AS INTEGER) AS deleted, CAST(FeedGenerated AS INTEGER) AS feed_generated, CAST(IsAccurate AS INTEGER) AS is_accurate
FROM laps JOIN (SELECT session_key, max(collected_at) AS collected_at FROM laps GROUP BY session_key) USING (session_key, collected_at)
