-- Drivers ranked by mean pace without pit laps in each race, against their finishing position.
WITH ll AS (
  SELECT session_key, max(collected_at) AS collected_at FROM laps GROUP BY session_key
), cur AS (
  SELECT DISTINCT l.* FROM laps l JOIN ll USING (session_key, collected_at) WHERE l.session = 'r'
), pace AS (
  SELECT session_key, DriverNumber, avg(LapTime / 1e6) AS mean_pace_ms FROM cur
  WHERE LapTime IS NOT NULL AND PitInTime IS NULL AND PitOutTime IS NULL
  GROUP BY session_key, DriverNumber
), rl AS (
  SELECT session_key, max(collected_at) AS collected_at FROM session_results GROUP BY session_key
), res AS (
  SELECT DISTINCT r.session_key, r.DriverNumber, CAST(r.Position AS INTEGER) AS position
  FROM session_results r JOIN rl USING (session_key, collected_at) WHERE r.session = 'r'
), ranked AS (
  SELECT p.*, CAST(rank() OVER (PARTITION BY session_key ORDER BY mean_pace_ms) AS INTEGER) AS pace_rank
  FROM pace p
)
SELECT k.session_key, k.DriverNumber AS driver_number, k.mean_pace_ms, k.pace_rank, r.position,
       k.pace_rank - r.position AS rank_minus_position
FROM ranked k LEFT JOIN res r USING (session_key, DriverNumber)
