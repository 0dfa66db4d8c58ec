-- Standard deviation and coefficient of variation of lap and sector times per driver and race.
WITH ll AS (
  SELECT session_key, max(collected_at) AS collected_at FROM laps GROUP BY session_key
), cur AS (
  SELECT DISTINCT l.* FROM laps l JOIN ll USING (session_key, collected_at) WHERE l.session = 'r'
)
SELECT session_key, DriverNumber AS driver_number,
       stddev_samp(LapTime / 1e6) AS lap_time_std,
       CASE WHEN avg(LapTime / 1e6) <> 0 THEN stddev_samp(LapTime / 1e6) / avg(LapTime / 1e6) END AS lap_time_cv,
       stddev_samp(Sector1Time / 1e6) AS sector1_std, stddev_samp(Sector2Time / 1e6) AS sector2_std,
       stddev_samp(Sector3Time / 1e6) AS sector3_std
FROM cur GROUP BY session_key, DriverNumber
