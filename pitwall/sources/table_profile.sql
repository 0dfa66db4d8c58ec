-- Rows, column count and mean of every integer or floating column of the raw tables.
-- One branch per numeric column; NaN is left out of the mean, found by its text.
SELECT 'race_calendar' AS table_name, 'year' AS column_name, count(*) AS row_count, CAST(9 AS INTEGER) AS column_count, avg("year") AS mean FROM race_calendar
UNION ALL
SELECT 'race_calendar' AS table_name, 'RoundNumber' AS column_name, count(*) AS row_count, CAST(9 AS INTEGER) AS column_count, avg("RoundNumber") AS mean FROM race_calendar
UNION ALL
SELECT 'laps' AS table_name, 'session_key' AS column_name, count(*) AS row_count, CAST(37 AS INTEGER) AS column_count, avg("session_key") AS mean FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'year' AS column_name, count(*) AS row_count, CAST(37 AS INTEGER) AS column_count, avg("year") AS mean FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'Time' AS column_name, count(*) AS row_count, CAST(37 AS INTEGER) AS column_count, avg("Time") AS mean FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'LapTime' AS column_name, count(*) AS row_count, CAST(37 AS INTEGER) AS column_count, avg("LapTime") AS mean FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'LapNumber' AS column_name, count(*) AS row_count, CAST(37 AS INTEGER) AS column_count, avg(CASE WHEN CAST("LapNumber" AS VARCHAR) NOT LIKE '%nan' THEN "LapNumber" END) AS mean FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'Stint' AS column_name, count(*) AS row_count, CAST(37 AS INTEGER) AS column_count, avg(CASE WHEN CAST("Stint" AS VARCHAR) NOT LIKE '%nan' THEN "Stint" END) AS mean FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'PitOutTime' AS column_name, count(*) AS row_count, CAST(37 AS INTEGER) AS column_count, avg("PitOutTime") AS mean FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'PitInTime' AS column_name, count(*) AS row_count, CAST(37 AS INTEGER) AS column_count, avg("PitInTime") AS mean FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'Sector1Time' AS column_name, count(*) AS row_count, CAST(37 AS INTEGER) AS column_count, avg("Sector1Time") AS mean FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'Sector2Time' AS column_name, count(*) AS row_count, CAST(37 AS INTEGER) AS column_count, avg("Sector2Time") AS mean FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'Sector3Time' AS column_name, count(*) AS row_count, CAST(37 AS INTEGER) AS column_count, avg("Sector3Time") AS mean FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'Sector1SessionTime' AS column_name, count(*) AS row_count, CAST(37 AS INTEGER) AS column_count, avg("Sector1SessionTime") AS mean FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'Sector2SessionTime' AS column_name, count(*) AS row_count, CAST(37 AS INTEGER) AS column_count, avg("Sector2SessionTime") AS mean FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'Sector3SessionTime' AS column_name, count(*) AS row_count, CAST(37 AS INTEGER) AS column_count, avg("Sector3SessionTime") AS mean FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'SpeedI1' AS column_name, count(*) AS row_count, CAST(37 AS INTEGER) AS column_count, avg(CASE WHEN CAST("SpeedI1" AS VARCHAR) NOT LIKE '%nan' THEN "SpeedI1" END) AS mean FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'SpeedI2' AS column_name, count(*) AS row_count, CAST(37 AS INTEGER) AS column_count, avg(CASE WHEN CAST("SpeedI2" AS VARCHAR) NOT LIKE '%nan' THEN "SpeedI2" END) AS mean FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'SpeedFL' AS column_name, count(*) AS row_count, CAST(37 AS INTEGER) AS column_count, avg(CASE WHEN CAST("SpeedFL" AS VARCHAR) NOT LIKE '%nan' THEN "SpeedFL" END) AS mean FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'SpeedST' AS column_name, count(*) AS row_count, CAST(37 AS INTEGER) AS column_count, avg(CASE WHEN CAST("SpeedST" AS VARCHAR) NOT LIKE '%nan' THEN "SpeedST" END) AS mean FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'TyreLife' AS column_name, count(*) AS row_count, CAST(37 AS INTEGER) AS column_count, avg(CASE WHEN CAST("TyreLife" AS VARCHAR) NOT LIKE '%nan' THEN "TyreLife" END) AS mean FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'LapStartTime' AS column_name, count(*) AS row_count, CAST(37 AS INTEGER) AS column_count, avg("LapStartTime") AS mean FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'Position' AS column_name, count(*) AS row_count, CAST(37 AS INTEGER) AS column_count, avg(CASE WHEN CAST("Position" AS VARCHAR) NOT LIKE '%nan' THEN "Position" END) AS mean FROM laps
UNION ALL
SELECT 'weather' AS table_name, 'session_key' AS column_name, count(*) AS row_count, CAST(14 AS INTEGER) AS column_count, avg("session_key") AS mean FROM weather
UNION ALL
SELECT 'weather' AS table_name, 'year' AS column_name, count(*) AS row_count, CAST(14 AS INTEGER) AS column_count, avg("year") AS mean FROM weather
UNION ALL
SELECT 'weather' AS table_name, 'Time' AS column_name, count(*) AS row_count, CAST(14 AS INTEGER) AS column_count, avg("Time") AS mean FROM weather
UNION ALL
SELECT 'weather' AS table_name, 'AirTemp' AS column_name, count(*) AS row_count, CAST(14 AS INTEGER) AS column_count, avg(CASE WHEN CAST("AirTemp" AS VARCHAR) NOT LIKE '%nan' THEN "AirTemp" END) AS mean FROM weather
UNION ALL
SELECT 'weather' AS table_name, 'Humidity' AS column_name, count(*) AS row_count, CAST(14 AS INTEGER) AS column_count, avg(CASE WHEN CAST("Humidity" AS VARCHAR) NOT LIKE '%nan' THEN "Humidity" END) AS mean FROM weather
UNION ALL
SELECT 'weather' AS table_name, 'Pressure' AS column_name, count(*) AS row_count, CAST(14 AS INTEGER) AS column_count, avg(CASE WHEN CAST("Pressure" AS VARCHAR) NOT LIKE '%nan' THEN "Pressure" END) AS mean FROM weather
UNION ALL
SELECT 'weather' AS table_name, 'TrackTemp' AS column_name, count(*) AS row_count, CAST(14 AS INTEGER) AS column_count, avg(CASE WHEN CAST("TrackTemp" AS VARCHAR) NOT LIKE '%nan' THEN "TrackTemp" END) AS mean FROM weather
UNION ALL
SELECT 'weather' AS table_name, 'WindDirection' AS column_name, count(*) AS row_count, CAST(14 AS INTEGER) AS column_count, avg("WindDirection") AS mean FROM weather
UNION ALL
SELECT 'weather' AS table_name, 'WindSpeed' AS column_name, count(*) AS row_count, CAST(14 AS INTEGER) AS column_count, avg(CASE WHEN CAST("WindSpeed" AS VARCHAR) NOT LIKE '%nan' THEN "WindSpeed" END) AS mean FROM weather
UNION ALL
SELECT 'session_results' AS table_name, 'session_key' AS column_name, count(*) AS row_count, CAST(27 AS INTEGER) AS column_count, avg("session_key") AS mean FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'year' AS column_name, count(*) AS row_count, CAST(27 AS INTEGER) AS column_count, avg("year") AS mean FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'Position' AS column_name, count(*) AS row_count, CAST(27 AS INTEGER) AS column_count, avg(CASE WHEN CAST("Position" AS VARCHAR) NOT LIKE '%nan' THEN "Position" END) AS mean FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'GridPosition' AS column_name, count(*) AS row_count, CAST(27 AS INTEGER) AS column_count, avg(CASE WHEN CAST("GridPosition" AS VARCHAR) NOT LIKE '%nan' THEN "GridPosition" END) AS mean FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'Q1' AS column_name, count(*) AS row_count, CAST(27 AS INTEGER) AS column_count, avg("Q1") AS mean FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'Q2' AS column_name, count(*) AS row_count, CAST(27 AS INTEGER) AS column_count, avg("Q2") AS mean FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'Q3' AS column_name, count(*) AS row_count, CAST(27 AS INTEGER) AS column_count, avg("Q3") AS mean FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'Time' AS column_name, count(*) AS row_count, CAST(27 AS INTEGER) AS column_count, avg("Time") AS mean FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'Points' AS column_name, count(*) AS row_count, CAST(27 AS INTEGER) AS column_count, avg(CASE WHEN CAST("Points" AS VARCHAR) NOT LIKE '%nan' THEN "Points" END) AS mean FROM session_results
UNION ALL
SELECT 'session_drivers' AS table_name, 'session_key' AS column_name, count(*) AS row_count, CAST(11 AS INTEGER) AS column_count, avg("session_key") AS mean FROM session_drivers
UNION ALL
SELECT 'session_drivers' AS table_name, 'year' AS column_name, count(*) AS row_count, CAST(11 AS INTEGER) AS column_count, avg("year") AS mean FROM session_drivers
