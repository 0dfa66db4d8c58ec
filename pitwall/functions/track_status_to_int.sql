-- Track-status text of every current lap and its integer value, NULL unless all ASCII digits.
WITH ll AS (
  SELECT session_key, max(collected_at) AS collected_at FROM laps GROUP BY session_key
), cur AS (
  SELECT DISTINCT l.* FROM laps l JOIN ll USING (session_key, collected_at)
)
SELECT session_key, DriverNumber AS driver_number, LapNumber AS lap_number, TrackStatus AS track_status,
       CASE WHEN regexp_full_match(TrackStatus, '[0-9]+') THEN TRY_CAST(TrackStatus AS INTEGER) END
         AS track_status_int
FROM cur
