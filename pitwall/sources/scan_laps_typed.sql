-- Every stored lap row as typed snake-case columns with millisecond times.
-- NaN is found by its text: a NaN test on a column can be folded away by Parquet statistics.
SELECT session_key, series, year, event_slug, session, Time / 1e6 AS time_ms, Driver AS driver,
       DriverNumber AS driver_number, LapTime / 1e6 AS lap_time_ms,
       CAST(CASE WHEN CAST(LapNumber AS VARCHAR) NOT LIKE '%nan' THEN LapNumber END AS INTEGER) AS lap_number,
       CAST(CASE WHEN CAST(Stint AS VARCHAR) NOT LIKE '%nan' THEN Stint END AS INTEGER) AS stint,
       PitOutTime / 1e6 AS pit_out_time_ms, PitInTime / 1e6 AS pit_in_time_ms,
       Sector1Time / 1e6 AS sector1_time_ms, Sector2Time / 1e6 AS sector2_time_ms,
       Sector3Time / 1e6 AS sector3_time_ms, Sector1SessionTime / 1e6 AS sector1_session_time_ms,
       Sector2SessionTime / 1e6 AS sector2_session_time_ms, Sector3SessionTime / 1e6 AS sector3_session_time_ms,
       CASE WHEN CAST(SpeedI1 AS VARCHAR) NOT LIKE '%nan' THEN SpeedI1 END AS speed_i1,
       CASE WHEN CAST(SpeedI2 AS VARCHAR) NOT LIKE '%nan' THEN SpeedI2 END AS speed_i2,
       CASE WHEN CAST(SpeedFL AS VARCHAR) NOT LIKE '%nan' THEN SpeedFL END AS speed_fl,
       CASE WHEN CAST(SpeedST AS VARCHAR) NOT LIKE '%nan' THEN SpeedST END AS speed_st,
       IsPersonalBest AS is_personal_best, Compound AS compound,
       CAST(CASE WHEN CAST(TyreLife AS VARCHAR) NOT LIKE '%nan' THEN TyreLife END AS INTEGER) AS tyre_life,
       FreshTyre AS fresh_tyre, Team AS team, LapStartTime / 1e6 AS lap_start_time_ms,
       LapStartDate AS lap_start_date, TrackStatus AS track_status,
       CAST(CASE WHEN CAST(Position AS VARCHAR) NOT LIKE '%nan' THEN Position END AS INTEGER) AS position,
       Deleted AS deleted, DeletedReason AS deleted_reason, FeedGenerated AS generated,
       IsAccurate AS is_accurate, collected_at
FROM laps
