-- Per-lap race features of the latest fetch of every race.
-- NaN is found by its text: a NaN test on a column can be folded away by Parquet statistics.
WITH latest AS (
  SELECT session_key, max(collected_at) AS collected_at FROM laps GROUP BY session_key
), cur AS (
  SELECT DISTINCT l.* FROM laps l JOIN latest USING (session_key, collected_at) WHERE l.session = 'r'
), typed AS (
  SELECT session_key, series, year, event_slug, DriverNumber AS driver_number, Driver AS driver,
         Team AS team, CAST(LapNumber AS INTEGER) AS lap_number, CAST(Stint AS INTEGER) AS stint,
         CAST(CASE WHEN CAST(Position AS VARCHAR) LIKE '%nan' THEN NULL ELSE Position END AS INTEGER) AS position,
         CAST(CASE WHEN CAST(TyreLife AS VARCHAR) LIKE '%nan' THEN NULL ELSE TyreLife END AS INTEGER) AS tyre_life,
         Compound AS compound, TrackStatus AS track_status,
         Time / 1e6 AS time_ms, LapTime / 1e6 AS lap_time_ms,
         Sector1Time / 1e6 AS sector1_time_ms, Sector2Time / 1e6 AS sector2_time_ms,
         Sector3Time / 1e6 AS sector3_time_ms, PitInTime / 1e6 AS pit_in_time_ms,
         PitOutTime / 1e6 AS pit_out_time_ms,
         CASE WHEN CAST(SpeedI1 AS VARCHAR) LIKE '%nan' THEN NULL ELSE SpeedI1 END AS speed_i1
  FROM cur
), f AS (
  SELECT *,
         CASE WHEN lap_time_ms > 0 THEN sector1_time_ms / lap_time_ms END AS sector1_time_ratio,
         CASE WHEN lap_time_ms > 0 THEN sector2_time_ms / lap_time_ms END AS sector2_time_ratio,
         CASE WHEN lap_time_ms > 0 THEN sector3_time_ms / lap_time_ms END AS sector3_time_ratio,
         CAST(CASE WHEN pit_in_time_ms IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS pit_stop_count,
         lap_time_ms - lag(lap_time_ms) OVER (PARTITION BY session_key, driver_number ORDER BY lap_number)
           AS delta_previous,
         lap_time_ms - min(lap_time_ms) OVER (PARTITION BY session_key, driver_number) AS delta_optimal
  FROM typed
)
SELECT session_key, series, year, event_slug, driver_number, driver, team, lap_number, stint, position,
       tyre_life, compound, track_status, time_ms, lap_time_ms, sector1_time_ms, sector2_time_ms,
       sector3_time_ms, pit_in_time_ms, pit_out_time_ms, speed_i1, sector1_time_ratio, sector2_time_ratio,
       sector3_time_ratio, pit_stop_count, delta_previous, delta_optimal,
       CASE WHEN tyre_life > 0 THEN delta_optimal / tyre_life ELSE 0 END AS tyre_degradation,
       lead(lap_time_ms) OVER w - lap_time_ms AS gap_ahead,
       lap_time_ms - lag(lap_time_ms) OVER w AS gap_behind
FROM f
WINDOW w AS (PARTITION BY session_key, lap_number ORDER BY position ASC NULLS LAST, driver_number)
