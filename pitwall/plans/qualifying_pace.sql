-- Q1/Q2/Q3 and best qualifying time per driver and qualifying session, with the gap to the session's best.
WITH rl AS (
  SELECT session_key, max(collected_at) AS collected_at FROM session_results GROUP BY session_key
), q AS (
  SELECT DISTINCT r.series, r.year, r.session_key, r.DriverNumber AS driver_number, r.TeamName AS team,
         CAST(r.Position AS INTEGER) AS position,
         r.Q1 / 1e6 AS q1_ms, r.Q2 / 1e6 AS q2_ms, r.Q3 / 1e6 AS q3_ms
  FROM session_results r JOIN rl USING (session_key, collected_at) WHERE r.session = 'q'
), b AS (
  SELECT *, least(q1_ms, q2_ms, q3_ms) AS best_ms FROM q
), pole AS (
  SELECT session_key, min(best_ms) AS pole FROM b GROUP BY session_key
)
SELECT series, year, session_key, driver_number, team, position, q1_ms, q2_ms, q3_ms, best_ms,
       best_ms - pole AS gap_ms, 100 * (best_ms / pole - 1) AS gap_pct
FROM b JOIN pole USING (session_key)
