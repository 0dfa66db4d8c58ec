-- Race results that a later fetch changed: the earliest and the latest fetch side by side.
WITH res AS (
  SELECT DISTINCT * FROM session_results WHERE session = 'r'
), span AS (
  SELECT session_key, DriverNumber, min(collected_at) AS first_at, max(collected_at) AS last_at
  FROM res GROUP BY session_key, DriverNumber HAVING count(DISTINCT collected_at) >= 2
)
SELECT s.session_key, s.DriverNumber AS driver_number, a.Position AS old_position, b.Position AS new_position,
       a.Points AS old_points, b.Points AS new_points, s.first_at AS first_collected_at,
       s.last_at AS last_collected_at
FROM span s
JOIN res a ON a.session_key = s.session_key AND a.DriverNumber = s.DriverNumber AND a.collected_at = s.first_at
JOIN res b ON b.session_key = s.session_key AND b.DriverNumber = s.DriverNumber AND b.collected_at = s.last_at
WHERE a.Position IS DISTINCT FROM b.Position OR a.Points IS DISTINCT FROM b.Points
