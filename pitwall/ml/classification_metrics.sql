-- Accuracy and class-size-weighted precision and recall under the grid-position predictor.
WITH rl AS (
  SELECT session_key, max(collected_at) AS collected_at FROM session_results GROUP BY session_key
), res AS (
  SELECT DISTINCT r.* FROM session_results r JOIN rl USING (session_key, collected_at) WHERE r.session = 'r'
), pred AS (
  SELECT CASE WHEN Position <= 5 THEN 0 WHEN Position <= 10 THEN 1 WHEN Position <= 15 THEN 2 ELSE 3 END AS t,
         CASE WHEN GridPosition <= 5 THEN 0 WHEN GridPosition <= 10 THEN 1 WHEN GridPosition <= 15 THEN 2 ELSE 3 END AS p
  FROM res WHERE Position IS NOT NULL AND GridPosition IS NOT NULL
), per AS (
  SELECT c.t, count(*) AS n, count(*) FILTER (WHERE c.t = c.p) AS hit,
         (SELECT count(*) FROM pred q WHERE q.p = c.t) AS predicted
  FROM pred c GROUP BY c.t
)
SELECT (SELECT avg(CASE WHEN t = p THEN 1.0 ELSE 0.0 END) FROM pred) AS accuracy,
       sum(n * CASE WHEN predicted = 0 THEN 0.0 ELSE hit / predicted END) / sum(n) AS weighted_precision,
       sum(n * hit / n) / sum(n) AS weighted_recall
FROM per
