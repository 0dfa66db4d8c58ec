-- Every stored weather sample as typed snake-case columns.
-- NaN is found by its text: a NaN test on a column can be folded away by Parquet statistics.
SELECT session_key, series, year, event_slug, session, Time / 1e6 AS time_ms,
       CASE WHEN CAST(AirTemp AS VARCHAR) NOT LIKE '%nan' THEN AirTemp END AS air_temp,
       CASE WHEN CAST(Humidity AS VARCHAR) NOT LIKE '%nan' THEN Humidity END AS humidity,
       CASE WHEN CAST(Pressure AS VARCHAR) NOT LIKE '%nan' THEN Pressure END AS pressure, Rainfall AS rainfall,
       CASE WHEN CAST(TrackTemp AS VARCHAR) NOT LIKE '%nan' THEN TrackTemp END AS track_temp, WindDirection AS wind_direction,
       CASE WHEN CAST(WindSpeed AS VARCHAR) NOT LIKE '%nan' THEN WindSpeed END AS wind_speed, collected_at
FROM weather
