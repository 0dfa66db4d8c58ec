-- Driver number, code, names and team of every session's current results.
WITH rl AS (
  SELECT session_key, max(collected_at) AS collected_at FROM session_results GROUP BY session_key
)
SELECT DISTINCT r.session_key, r.DriverNumber AS driver_number, r.Abbreviation AS driver_code,
       r.FirstName AS first_name, r.LastName AS last_name, r.TeamName AS team_name
FROM session_results r JOIN rl USING (session_key, collected_at)
