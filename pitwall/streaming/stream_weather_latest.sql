-- Every session's latest weather sample once all samples have streamed in.
-- NaN is found by its text: a NaN test on a column can be folded away by Parquet statistics.
WITH wl AS (
  SELECT session_key, max(collected_at) AS collected_at FROM weather GROUP BY session_key
), cw AS (
  SELECT DISTINCT w.session_key, w.Time, w.AirTemp AS air_temp, w.TrackTemp AS track_temp,
         CASE WHEN CAST(w.Humidity AS VARCHAR) LIKE '%nan' THEN NULL ELSE w.Humidity END AS humidity,
         w.Pressure AS pressure, w.Rainfall AS rainfall
  FROM weather w JOIN wl USING (session_key, collected_at) WHERE w.Time IS NOT NULL
)
SELECT session_key, Time / 1e6 AS time_ms, air_temp, track_temp, humidity, rainfall FROM cw
QUALIFY row_number() OVER (PARTITION BY session_key
                           ORDER BY Time DESC, air_temp DESC, humidity DESC NULLS LAST, pressure DESC) = 1
