-- Every current lap with its session's latest weather sample at or before the lap's end.
-- NaN is found by its text: a NaN test on a column can be folded away by Parquet statistics.
WITH ll AS (
  SELECT session_key, max(collected_at) AS collected_at FROM laps GROUP BY session_key
), cl AS (
  SELECT DISTINCT l.* FROM laps l JOIN ll USING (session_key, collected_at)
), wl AS (
  SELECT session_key, max(collected_at) AS collected_at FROM weather GROUP BY session_key
), cw AS (
  SELECT DISTINCT w.* FROM weather w JOIN wl USING (session_key, collected_at)
), ws AS (
  SELECT session_key, Time, AirTemp AS air_temp,
         CASE WHEN CAST(Humidity AS VARCHAR) LIKE '%nan' THEN NULL ELSE Humidity END AS humidity,
         Pressure AS pressure, Rainfall AS rainfall, TrackTemp AS track_temp,
         WindDirection AS wind_direction, WindSpeed AS wind_speed
  FROM cw WHERE Time IS NOT NULL
), one AS (
  SELECT * FROM ws
  QUALIFY row_number() OVER (PARTITION BY session_key, Time
                             ORDER BY air_temp DESC, humidity DESC NULLS LAST, pressure DESC) = 1
)
SELECT l.session_key, l.DriverNumber AS driver_number, CAST(l.LapNumber AS INTEGER) AS lap_number,
       l.Time / 1e6 AS time_ms, w.Time / 1e6 AS weather_time_ms, w.air_temp, w.humidity, w.pressure,
       w.rainfall, w.track_temp, w.wind_direction, w.wind_speed
FROM cl l ASOF LEFT JOIN one w ON l.session_key = w.session_key AND l.Time >= w.Time
