-- Every driver of a race with names, grid, finish, points, status, laps, best lap and stops.
WITH driven AS (
  SELECT session_key, series, year, event_slug, DriverNumber AS driver_number, count(*) AS laps,
         min(CASE WHEN Deleted IS NOT TRUE THEN LapTime END) / 1e6 AS best_lap_ms, count(PitInTime) AS stops
  FROM (SELECT DISTINCT l.* FROM laps l
        JOIN (SELECT session_key, max(collected_at) AS collected_at FROM laps GROUP BY session_key) USING (session_key, collected_at) WHERE l.session = 'r')
  GROUP BY ALL
), res AS (
  SELECT DISTINCT r.* FROM session_results r
  JOIN (SELECT session_key, max(collected_at) AS collected_at FROM session_results GROUP BY session_key) USING (session_key, collected_at) WHERE r.session = 'r'
), listed AS (
  SELECT DISTINCT d.* FROM session_drivers d
  JOIN (SELECT session_key, max(collected_at) AS collected_at FROM session_drivers GROUP BY session_key) USING (session_key, collected_at)
)
SELECT session_key, coalesce(l.series, r.series) AS series, coalesce(l.year, r.year) AS year, coalesce(l.event_slug, r.event_slug) AS event_slug, driver_number,
       CASE WHEN d.session_key IS NOT NULL THEN d.driver_code ELSE r.Abbreviation END AS driver_code,
       CASE WHEN d.session_key IS NOT NULL THEN d.first_name ELSE r.FirstName END AS first_name,
       CASE WHEN d.session_key IS NOT NULL THEN d.last_name ELSE r.LastName END AS last_name,
       CASE WHEN d.session_key IS NOT NULL THEN d.team_name ELSE r.TeamName END AS team_name,
       CASE WHEN CAST(GridPosition AS VARCHAR) NOT LIKE '%nan' THEN GridPosition END AS grid_position,
       CASE WHEN CAST(Position AS VARCHAR) NOT LIKE '%nan' THEN Position END AS position,
       CASE WHEN CAST(Points AS VARCHAR) NOT LIKE '%nan' THEN Points END AS points,
       r.Status AS status, coalesce(laps, 0) AS laps, best_lap_ms, coalesce(stops, 0) AS stops
FROM driven l FULL JOIN (SELECT *, DriverNumber AS driver_number FROM res) r USING (session_key, driver_number)
LEFT JOIN listed d USING (session_key, driver_number)
