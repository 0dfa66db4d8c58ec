-- One feature row per driver and race: lap pace, as-of weather, flags, tyres, result and form.
-- NaN is found by its text: a NaN test on a column can be folded away by Parquet statistics.
WITH ll AS (
  SELECT session_key, max(collected_at) AS collected_at FROM laps GROUP BY session_key
), cl AS (
  SELECT DISTINCT l.* FROM laps l JOIN ll USING (session_key, collected_at) WHERE l.session = 'r'
), wl AS (
  SELECT session_key, max(collected_at) AS collected_at FROM weather GROUP BY session_key
), cw AS (
  SELECT DISTINCT w.* FROM weather w JOIN wl USING (session_key, collected_at) WHERE w.session = 'r'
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
), lw AS (
  SELECT l.session_key, l.series, l.year, l.DriverNumber AS driver_number, l.LapNumber AS lap_number,
         l.LapTime / 1e6 AS lap_time_ms, l.PitOutTime / 1e6 AS pit_out_time_ms,
         l.PitInTime / 1e6 AS pit_in_time_ms, l.Sector1Time / 1e6 AS sector1_time_ms,
         CASE WHEN CAST(l.SpeedI1 AS VARCHAR) LIKE '%nan' THEN NULL ELSE l.SpeedI1 END AS speed_i1,
         l.FreshTyre AS fresh_tyre, l.IsPersonalBest AS is_personal_best, l.Deleted AS deleted,
         CASE WHEN CAST(l.Stint AS VARCHAR) LIKE '%nan' THEN NULL ELSE l.Stint END AS stint,
         l.TyreLife AS tyre_life, l.Compound AS compound, l.TrackStatus AS track_status,
         w.air_temp, w.humidity, w.pressure, w.rainfall, w.track_temp, w.wind_direction, w.wind_speed
  FROM cl l ASOF LEFT JOIN one w ON l.session_key = w.session_key AND l.Time >= w.Time
), firsts AS (
  SELECT session_key, driver_number, compound AS compound_first, track_status AS track_status_first
  FROM lw QUALIFY row_number() OVER (PARTITION BY session_key, driver_number ORDER BY lap_number) = 1
), summary AS (
  SELECT session_key, series, year, driver_number,
         avg(lap_time_ms) AS lap_time_mean, avg(pit_out_time_ms) AS pit_out_time_mean,
         avg(pit_in_time_ms) AS pit_in_time_mean, avg(sector1_time_ms) AS sector1_time_mean,
         max(sector1_time_ms) AS sector1_time_max, min(sector1_time_ms) AS sector1_time_min,
         avg(speed_i1) AS speed_i1_mean, max(speed_i1) AS speed_i1_max, min(speed_i1) AS speed_i1_min,
         avg(air_temp) AS air_temp_mean, avg(humidity) AS humidity_mean, avg(pressure) AS pressure_mean,
         avg(track_temp) AS track_temp_mean, avg(wind_speed) AS wind_speed_mean,
         avg(CASE WHEN rainfall THEN 1.0 ELSE 0.0 END) AS rainfall_mean,
         avg(CASE WHEN fresh_tyre THEN 1.0 ELSE 0.0 END) AS fresh_tyre_mean,
         count(CASE WHEN is_personal_best THEN 1 END) AS is_personal_best_sum,
         count(CASE WHEN deleted THEN 1 END) AS deleted_sum,
         count(DISTINCT stint) AS stint_nunique,
         count(DISTINCT wind_direction) AS wind_direction_nunique,
         CASE WHEN count(CASE WHEN tyre_life = 1 THEN 1 END) > 0
              THEN count(CASE WHEN tyre_life = 1 THEN 1 END) END AS tyre_change_count
  FROM lw GROUP BY session_key, series, year, driver_number
), rl AS (
  SELECT session_key, max(collected_at) AS collected_at FROM session_results GROUP BY session_key
), res AS (
  SELECT DISTINCT r.* FROM session_results r JOIN rl USING (session_key, collected_at) WHERE r.session = 'r'
), starts AS (
  SELECT session_key, min(LapStartDate) AS start FROM cl WHERE LapStartDate IS NOT NULL GROUP BY session_key
), ordered AS (
  SELECT r.session_key, r.series, r.DriverNumber AS driver_number, r.Position AS position,
         r.TeamId AS team_id, s.start
  FROM res r LEFT JOIN starts s USING (session_key)
), form AS (
  SELECT a.session_key, a.driver_number, count(b.session_key) AS experience,
         CASE WHEN count(b.session_key) = 0 THEN 0.0
              ELSE count(CASE WHEN b.position <= 10 THEN 1 END) / count(b.session_key) END AS win_rate
  FROM summary a LEFT JOIN starts s USING (session_key) LEFT JOIN ordered b
    ON a.series = b.series AND a.driver_number = b.driver_number
   AND (b.start < s.start OR (b.start = s.start AND b.session_key < a.session_key))
  GROUP BY a.session_key, a.driver_number
)
SELECT s.session_key, s.series, s.year, s.driver_number,
       lap_time_mean, pit_out_time_mean, pit_in_time_mean, sector1_time_mean, sector1_time_max,
       sector1_time_min, speed_i1_mean, speed_i1_max, speed_i1_min, air_temp_mean, humidity_mean,
       pressure_mean, track_temp_mean, wind_speed_mean, rainfall_mean, fresh_tyre_mean,
       is_personal_best_sum, deleted_sum, stint_nunique, wind_direction_nunique,
       f.compound_first, f.track_status_first, s.tyre_change_count,
       CAST(o.position AS INTEGER) AS position, o.team_id, form.experience, form.win_rate
FROM summary s
JOIN firsts f USING (session_key, driver_number)
JOIN form USING (session_key, driver_number)
LEFT JOIN ordered o USING (session_key, driver_number)
