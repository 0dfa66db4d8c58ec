-- Percent correct per true finishing band under the grid-position predictor.
WITH rl AS (
  SELECT session_key, max(collected_at) AS collected_at FROM session_results GROUP BY session_key
), res AS (
  SELECT DISTINCT r.* FROM session_results r JOIN rl USING (session_key, collected_at) WHERE r.session = 'r'
), pred AS (
  SELECT CASE WHEN Position <= 5 THEN 0 WHEN Position <= 10 THEN 1 WHEN Position <= 15 THEN 2 ELSE 3 END AS t,
         CASE WHEN GridPosition <= 5 THEN 0 WHEN GridPosition <= 10 THEN 1 WHEN GridPosition <= 15 THEN 2 ELSE 3 END AS p
  FROM res WHERE Position IS NOT NULL AND GridPosition IS NOT NULL
)
SELECT CAST(t AS INTEGER) AS band, count(*) AS total, count(*) FILTER (WHERE t = p) AS correct,
       round_even(100.0 * count(*) FILTER (WHERE t = p) / count(*), 2) AS accuracy_pct
FROM pred GROUP BY t
