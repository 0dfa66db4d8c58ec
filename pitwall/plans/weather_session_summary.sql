-- Weather profile of every session from its samples alone.
-- NaN is found by its text: a NaN test on a column can be folded away by Parquet statistics.
WITH wl AS (
  SELECT session_key, max(collected_at) AS collected_at FROM weather GROUP BY session_key
), cw AS (
  SELECT DISTINCT w.* FROM weather w JOIN wl USING (session_key, collected_at)
)
SELECT session_key, count(*) AS samples, avg(AirTemp) AS air_temp_mean, avg(TrackTemp) AS track_temp_mean,
       avg(CASE WHEN CAST(Humidity AS VARCHAR) LIKE '%nan' THEN NULL ELSE Humidity END) AS humidity_mean,
       avg(WindSpeed) AS wind_speed_mean, max(TrackTemp) AS track_temp_max, min(TrackTemp) AS track_temp_min,
       avg(CASE WHEN Rainfall THEN 1.0 ELSE 0.0 END) AS wet_share
FROM cw GROUP BY session_key
