-- Compound, lap span, laps, pace without pit laps and end tyre age per driver, race and stint.
-- NaN is found by its text: a NaN test on a column can be folded away by Parquet statistics.
WITH ll AS (
  SELECT session_key, max(collected_at) AS collected_at FROM laps GROUP BY session_key
), cur AS (
  SELECT DISTINCT l.* FROM laps l JOIN ll USING (session_key, collected_at) WHERE l.session = 'r' AND l.Stint IS NOT NULL AND CAST(l.Stint AS VARCHAR) NOT LIKE '%nan'
), ends AS (
  SELECT session_key, DriverNumber, Stint,
         first(Compound ORDER BY LapNumber) AS compound,
         first(TyreLife ORDER BY LapNumber DESC) AS end_life
  FROM cur GROUP BY session_key, DriverNumber, Stint
)
SELECT c.session_key, c.DriverNumber AS driver_number, CAST(c.Stint AS INTEGER) AS stint,
       any_value(e.compound) AS compound,
       CAST(min(c.LapNumber) AS INTEGER) AS first_lap, CAST(max(c.LapNumber) AS INTEGER) AS last_lap,
       count(*) AS laps,
       avg(CASE WHEN c.PitInTime IS NULL AND c.PitOutTime IS NULL THEN c.LapTime / 1e6 END) AS mean_lap_time_ms,
       CAST(any_value(e.end_life) AS INTEGER) AS end_tyre_life
FROM cur c JOIN ends e USING (session_key, DriverNumber, Stint)
GROUP BY c.session_key, c.DriverNumber, c.Stint
