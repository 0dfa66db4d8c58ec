-- Stored type, rows, NULL, NaN and empty-string counts of every column of the raw tables.
-- One branch per stored column; NaN is found by its text, as Parquet statistics can fold a NaN test.
SELECT 'race_calendar' AS table_name, 'series' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("series") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "series" = '') AS empty_count FROM race_calendar
UNION ALL
SELECT 'race_calendar' AS table_name, 'year' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) - count("year") AS null_count, 0 AS nan_count, 0 AS empty_count FROM race_calendar
UNION ALL
SELECT 'race_calendar' AS table_name, 'RoundNumber' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) - count("RoundNumber") AS null_count, 0 AS nan_count, 0 AS empty_count FROM race_calendar
UNION ALL
SELECT 'race_calendar' AS table_name, 'Country' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("Country") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "Country" = '') AS empty_count FROM race_calendar
UNION ALL
SELECT 'race_calendar' AS table_name, 'Location' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("Location") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "Location" = '') AS empty_count FROM race_calendar
UNION ALL
SELECT 'race_calendar' AS table_name, 'OfficialEventName' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("OfficialEventName") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "OfficialEventName" = '') AS empty_count FROM race_calendar
UNION ALL
SELECT 'race_calendar' AS table_name, 'EventName' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("EventName") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "EventName" = '') AS empty_count FROM race_calendar
UNION ALL
SELECT 'race_calendar' AS table_name, 'EventDate' AS column_name, 'timestamp' AS data_type, count(*) AS rows, count(*) - count("EventDate") AS null_count, 0 AS nan_count, 0 AS empty_count FROM race_calendar
UNION ALL
SELECT 'race_calendar' AS table_name, 'EventFormat' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("EventFormat") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "EventFormat" = '') AS empty_count FROM race_calendar
UNION ALL
SELECT 'laps' AS table_name, 'session_key' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count("session_key") AS null_count, 0 AS nan_count, 0 AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'series' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("series") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "series" = '') AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'year' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) - count("year") AS null_count, 0 AS nan_count, 0 AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'event_slug' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("event_slug") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "event_slug" = '') AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'session' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("session") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "session" = '') AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'Time' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count("Time") AS null_count, 0 AS nan_count, 0 AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'Driver' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("Driver") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "Driver" = '') AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'DriverNumber' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("DriverNumber") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "DriverNumber" = '') AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'LapTime' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count("LapTime") AS null_count, 0 AS nan_count, 0 AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'LapNumber' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count("LapNumber") AS null_count, count(*) FILTER (WHERE CAST("LapNumber" AS VARCHAR) LIKE '%nan') AS nan_count, 0 AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'Stint' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count("Stint") AS null_count, count(*) FILTER (WHERE CAST("Stint" AS VARCHAR) LIKE '%nan') AS nan_count, 0 AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'PitOutTime' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count("PitOutTime") AS null_count, 0 AS nan_count, 0 AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'PitInTime' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count("PitInTime") AS null_count, 0 AS nan_count, 0 AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'Sector1Time' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count("Sector1Time") AS null_count, 0 AS nan_count, 0 AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'Sector2Time' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count("Sector2Time") AS null_count, 0 AS nan_count, 0 AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'Sector3Time' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count("Sector3Time") AS null_count, 0 AS nan_count, 0 AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'Sector1SessionTime' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count("Sector1SessionTime") AS null_count, 0 AS nan_count, 0 AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'Sector2SessionTime' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count("Sector2SessionTime") AS null_count, 0 AS nan_count, 0 AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'Sector3SessionTime' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count("Sector3SessionTime") AS null_count, 0 AS nan_count, 0 AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'SpeedI1' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count("SpeedI1") AS null_count, count(*) FILTER (WHERE CAST("SpeedI1" AS VARCHAR) LIKE '%nan') AS nan_count, 0 AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'SpeedI2' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count("SpeedI2") AS null_count, count(*) FILTER (WHERE CAST("SpeedI2" AS VARCHAR) LIKE '%nan') AS nan_count, 0 AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'SpeedFL' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count("SpeedFL") AS null_count, count(*) FILTER (WHERE CAST("SpeedFL" AS VARCHAR) LIKE '%nan') AS nan_count, 0 AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'SpeedST' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count("SpeedST") AS null_count, count(*) FILTER (WHERE CAST("SpeedST" AS VARCHAR) LIKE '%nan') AS nan_count, 0 AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'IsPersonalBest' AS column_name, 'boolean' AS data_type, count(*) AS rows, count(*) - count("IsPersonalBest") AS null_count, 0 AS nan_count, 0 AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'Compound' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("Compound") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "Compound" = '') AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'TyreLife' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count("TyreLife") AS null_count, count(*) FILTER (WHERE CAST("TyreLife" AS VARCHAR) LIKE '%nan') AS nan_count, 0 AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'FreshTyre' AS column_name, 'boolean' AS data_type, count(*) AS rows, count(*) - count("FreshTyre") AS null_count, 0 AS nan_count, 0 AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'Team' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("Team") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "Team" = '') AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'LapStartTime' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count("LapStartTime") AS null_count, 0 AS nan_count, 0 AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'LapStartDate' AS column_name, 'timestamp' AS data_type, count(*) AS rows, count(*) - count("LapStartDate") AS null_count, 0 AS nan_count, 0 AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'TrackStatus' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("TrackStatus") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "TrackStatus" = '') AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'Position' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count("Position") AS null_count, count(*) FILTER (WHERE CAST("Position" AS VARCHAR) LIKE '%nan') AS nan_count, 0 AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'Deleted' AS column_name, 'boolean' AS data_type, count(*) AS rows, count(*) - count("Deleted") AS null_count, 0 AS nan_count, 0 AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'DeletedReason' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("DeletedReason") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "DeletedReason" = '') AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'FeedGenerated' AS column_name, 'boolean' AS data_type, count(*) AS rows, count(*) - count("FeedGenerated") AS null_count, 0 AS nan_count, 0 AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'IsAccurate' AS column_name, 'boolean' AS data_type, count(*) AS rows, count(*) - count("IsAccurate") AS null_count, 0 AS nan_count, 0 AS empty_count FROM laps
UNION ALL
SELECT 'laps' AS table_name, 'collected_at' AS column_name, 'timestamp' AS data_type, count(*) AS rows, count(*) - count("collected_at") AS null_count, 0 AS nan_count, 0 AS empty_count FROM laps
UNION ALL
SELECT 'weather' AS table_name, 'session_key' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count("session_key") AS null_count, 0 AS nan_count, 0 AS empty_count FROM weather
UNION ALL
SELECT 'weather' AS table_name, 'series' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("series") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "series" = '') AS empty_count FROM weather
UNION ALL
SELECT 'weather' AS table_name, 'year' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) - count("year") AS null_count, 0 AS nan_count, 0 AS empty_count FROM weather
UNION ALL
SELECT 'weather' AS table_name, 'event_slug' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("event_slug") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "event_slug" = '') AS empty_count FROM weather
UNION ALL
SELECT 'weather' AS table_name, 'session' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("session") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "session" = '') AS empty_count FROM weather
UNION ALL
SELECT 'weather' AS table_name, 'Time' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count("Time") AS null_count, 0 AS nan_count, 0 AS empty_count FROM weather
UNION ALL
SELECT 'weather' AS table_name, 'AirTemp' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count("AirTemp") AS null_count, count(*) FILTER (WHERE CAST("AirTemp" AS VARCHAR) LIKE '%nan') AS nan_count, 0 AS empty_count FROM weather
UNION ALL
SELECT 'weather' AS table_name, 'Humidity' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count("Humidity") AS null_count, count(*) FILTER (WHERE CAST("Humidity" AS VARCHAR) LIKE '%nan') AS nan_count, 0 AS empty_count FROM weather
UNION ALL
SELECT 'weather' AS table_name, 'Pressure' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count("Pressure") AS null_count, count(*) FILTER (WHERE CAST("Pressure" AS VARCHAR) LIKE '%nan') AS nan_count, 0 AS empty_count FROM weather
UNION ALL
SELECT 'weather' AS table_name, 'Rainfall' AS column_name, 'boolean' AS data_type, count(*) AS rows, count(*) - count("Rainfall") AS null_count, 0 AS nan_count, 0 AS empty_count FROM weather
UNION ALL
SELECT 'weather' AS table_name, 'TrackTemp' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count("TrackTemp") AS null_count, count(*) FILTER (WHERE CAST("TrackTemp" AS VARCHAR) LIKE '%nan') AS nan_count, 0 AS empty_count FROM weather
UNION ALL
SELECT 'weather' AS table_name, 'WindDirection' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count("WindDirection") AS null_count, 0 AS nan_count, 0 AS empty_count FROM weather
UNION ALL
SELECT 'weather' AS table_name, 'WindSpeed' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count("WindSpeed") AS null_count, count(*) FILTER (WHERE CAST("WindSpeed" AS VARCHAR) LIKE '%nan') AS nan_count, 0 AS empty_count FROM weather
UNION ALL
SELECT 'weather' AS table_name, 'collected_at' AS column_name, 'timestamp' AS data_type, count(*) AS rows, count(*) - count("collected_at") AS null_count, 0 AS nan_count, 0 AS empty_count FROM weather
UNION ALL
SELECT 'session_results' AS table_name, 'session_key' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count("session_key") AS null_count, 0 AS nan_count, 0 AS empty_count FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'series' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("series") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "series" = '') AS empty_count FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'year' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) - count("year") AS null_count, 0 AS nan_count, 0 AS empty_count FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'event_slug' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("event_slug") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "event_slug" = '') AS empty_count FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'session' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("session") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "session" = '') AS empty_count FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'DriverNumber' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("DriverNumber") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "DriverNumber" = '') AS empty_count FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'BroadcastName' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("BroadcastName") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "BroadcastName" = '') AS empty_count FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'Abbreviation' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("Abbreviation") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "Abbreviation" = '') AS empty_count FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'DriverId' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("DriverId") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "DriverId" = '') AS empty_count FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'TeamName' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("TeamName") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "TeamName" = '') AS empty_count FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'TeamColor' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("TeamColor") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "TeamColor" = '') AS empty_count FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'TeamId' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("TeamId") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "TeamId" = '') AS empty_count FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'FirstName' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("FirstName") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "FirstName" = '') AS empty_count FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'LastName' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("LastName") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "LastName" = '') AS empty_count FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'FullName' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("FullName") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "FullName" = '') AS empty_count FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'HeadshotUrl' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("HeadshotUrl") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "HeadshotUrl" = '') AS empty_count FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'CountryCode' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("CountryCode") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "CountryCode" = '') AS empty_count FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'Position' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count("Position") AS null_count, count(*) FILTER (WHERE CAST("Position" AS VARCHAR) LIKE '%nan') AS nan_count, 0 AS empty_count FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'ClassifiedPosition' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("ClassifiedPosition") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "ClassifiedPosition" = '') AS empty_count FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'GridPosition' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count("GridPosition") AS null_count, count(*) FILTER (WHERE CAST("GridPosition" AS VARCHAR) LIKE '%nan') AS nan_count, 0 AS empty_count FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'Q1' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count("Q1") AS null_count, 0 AS nan_count, 0 AS empty_count FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'Q2' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count("Q2") AS null_count, 0 AS nan_count, 0 AS empty_count FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'Q3' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count("Q3") AS null_count, 0 AS nan_count, 0 AS empty_count FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'Time' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count("Time") AS null_count, 0 AS nan_count, 0 AS empty_count FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'Status' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("Status") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "Status" = '') AS empty_count FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'Points' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count("Points") AS null_count, count(*) FILTER (WHERE CAST("Points" AS VARCHAR) LIKE '%nan') AS nan_count, 0 AS empty_count FROM session_results
UNION ALL
SELECT 'session_results' AS table_name, 'collected_at' AS column_name, 'timestamp' AS data_type, count(*) AS rows, count(*) - count("collected_at") AS null_count, 0 AS nan_count, 0 AS empty_count FROM session_results
UNION ALL
SELECT 'session_drivers' AS table_name, 'session_key' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count("session_key") AS null_count, 0 AS nan_count, 0 AS empty_count FROM session_drivers
UNION ALL
SELECT 'session_drivers' AS table_name, 'series' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("series") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "series" = '') AS empty_count FROM session_drivers
UNION ALL
SELECT 'session_drivers' AS table_name, 'year' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) - count("year") AS null_count, 0 AS nan_count, 0 AS empty_count FROM session_drivers
UNION ALL
SELECT 'session_drivers' AS table_name, 'event_slug' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("event_slug") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "event_slug" = '') AS empty_count FROM session_drivers
UNION ALL
SELECT 'session_drivers' AS table_name, 'session' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("session") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "session" = '') AS empty_count FROM session_drivers
UNION ALL
SELECT 'session_drivers' AS table_name, 'driver_number' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("driver_number") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "driver_number" = '') AS empty_count FROM session_drivers
UNION ALL
SELECT 'session_drivers' AS table_name, 'driver_code' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("driver_code") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "driver_code" = '') AS empty_count FROM session_drivers
UNION ALL
SELECT 'session_drivers' AS table_name, 'first_name' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("first_name") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "first_name" = '') AS empty_count FROM session_drivers
UNION ALL
SELECT 'session_drivers' AS table_name, 'last_name' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("last_name") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "last_name" = '') AS empty_count FROM session_drivers
UNION ALL
SELECT 'session_drivers' AS table_name, 'team_name' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count("team_name") AS null_count, 0 AS nan_count, count(*) FILTER (WHERE "team_name" = '') AS empty_count FROM session_drivers
UNION ALL
SELECT 'session_drivers' AS table_name, 'collected_at' AS column_name, 'timestamp' AS data_type, count(*) AS rows, count(*) - count("collected_at") AS null_count, 0 AS nan_count, 0 AS empty_count FROM session_drivers
