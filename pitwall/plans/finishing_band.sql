-- Finishing band of every current race result.
WITH rl AS (
  SELECT session_key, max(collected_at) AS collected_at FROM session_results GROUP BY session_key
), res AS (
  SELECT DISTINCT r.* FROM session_results r JOIN rl USING (session_key, collected_at) WHERE r.session = 'r'
)
SELECT session_key, DriverNumber AS driver_number, CAST(Position AS INTEGER) AS position,
       CAST(CASE WHEN Position IS NULL THEN NULL WHEN Position <= 5 THEN 0 WHEN Position <= 10 THEN 1
                 WHEN Position <= 15 THEN 2 ELSE 3 END AS INTEGER) AS position_group
FROM res
