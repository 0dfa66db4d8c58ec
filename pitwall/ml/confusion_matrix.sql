-- True against grid-predicted finishing band counts, zero-filled over the bands seen.
WITH rl AS (
  SELECT session_key, max(collected_at) AS collected_at FROM session_results GROUP BY session_key
), res AS (
  SELECT DISTINCT r.* FROM session_results r JOIN rl USING (session_key, collected_at) WHERE r.session = 'r'
), pred AS (
  SELECT CASE WHEN Position <= 5 THEN 0 WHEN Position <= 10 THEN 1 WHEN Position <= 15 THEN 2 ELSE 3 END AS t,
         CASE WHEN GridPosition <= 5 THEN 0 WHEN GridPosition <= 10 THEN 1 WHEN GridPosition <= 15 THEN 2 ELSE 3 END AS p
  FROM res WHERE Position IS NOT NULL AND GridPosition IS NOT NULL
), b AS (SELECT t AS band FROM pred UNION SELECT p FROM pred)
SELECT CAST(x.band AS INTEGER) AS true_band, CAST(y.band AS INTEGER) AS predicted_band,
       (SELECT count(*) FROM pred WHERE t = x.band AND p = y.band) AS count
FROM b x, b y
