-- Laps, mean pace and lap-time slope on tyre life per race and compound, pit laps excluded.
-- NaN is found by its text: a NaN test on a column can be folded away by Parquet statistics.
WITH ll AS (
  SELECT session_key, max(collected_at) AS collected_at FROM laps GROUP BY session_key
), cur AS (
  SELECT DISTINCT l.* FROM laps l JOIN ll USING (session_key, collected_at) WHERE l.session = 'r'
), used AS (
  SELECT session_key, Compound, LapTime / 1e6 AS t, TyreLife AS life FROM cur
  WHERE LapTime IS NOT NULL AND TyreLife IS NOT NULL AND CAST(TyreLife AS VARCHAR) NOT LIKE '%nan' AND Compound IS NOT NULL
    AND PitInTime IS NULL AND PitOutTime IS NULL
)
SELECT session_key, Compound AS compound, count(*) AS laps, avg(t) AS mean_lap_time_ms,
       CASE WHEN min(life) < max(life) THEN regr_slope(t, life) END AS slope_ms_per_lap
FROM used GROUP BY session_key, Compound
