-- Each driver's earlier races and top-ten finishes before every race.
WITH rl AS (
  SELECT session_key, max(collected_at) AS collected_at FROM session_results GROUP BY session_key
), res AS (
  SELECT DISTINCT r.* FROM session_results r JOIN rl USING (session_key, collected_at) WHERE r.session = 'r'
), ll AS (
  SELECT session_key, max(collected_at) AS collected_at FROM laps GROUP BY session_key
), starts AS (
  SELECT l.session_key, min(l.LapStartDate) AS start
  FROM (SELECT DISTINCT l.* FROM laps l JOIN ll USING (session_key, collected_at) WHERE l.session = 'r') l
  WHERE l.LapStartDate IS NOT NULL GROUP BY l.session_key
), ordered AS (
  SELECT r.session_key, r.series, r.DriverNumber AS driver_number, r.Position AS position, s.start
  FROM res r JOIN starts s USING (session_key)
)
SELECT a.session_key, a.series, a.driver_number,
       count(b.session_key) AS experience,
       count(CASE WHEN b.position <= 10 THEN 1 END) AS wins,
       CASE WHEN count(b.session_key) = 0 THEN 0.0
            ELSE count(CASE WHEN b.position <= 10 THEN 1 END) / count(b.session_key) END AS win_rate
FROM ordered a LEFT JOIN ordered b
  ON a.series = b.series AND a.driver_number = b.driver_number
 AND (b.start < a.start OR (b.start = a.start AND b.session_key < a.session_key))
GROUP BY a.session_key, a.series, a.driver_number
