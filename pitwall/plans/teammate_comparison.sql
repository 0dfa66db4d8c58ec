-- How often each of two teammates qualified and finished ahead in a season, and their mean gap on equal laps.
WITH res AS (
  SELECT DISTINCT series, year, session_key, session, TeamId AS team_id, DriverNumber AS d,
         CASE WHEN CAST(Position AS VARCHAR) LIKE '%nan' THEN NULL ELSE Position END AS p
  FROM session_results
  JOIN (SELECT session_key, max(collected_at) AS collected_at FROM session_results GROUP BY session_key) USING (session_key, collected_at)
  WHERE session IN ('q', 'r')
), pairs AS (
  SELECT a.series, a.year, a.team_id, a.session_key, a.session, a.d AS driver_a, b.d AS driver_b, a.p AS pa, b.p AS pb
  FROM res a JOIN res b ON a.session_key = b.session_key AND a.team_id = b.team_id AND a.d < b.d
), lap AS (
  SELECT DISTINCT session_key, DriverNumber AS d, LapNumber, LapTime
  FROM laps JOIN (SELECT session_key, max(collected_at) AS collected_at FROM laps GROUP BY session_key) USING (session_key, collected_at)
  WHERE session = 'r' AND LapTime IS NOT NULL AND PitInTime IS NULL AND PitOutTime IS NULL
), gaps AS (
  SELECT series, year, team_id, driver_a, driver_b, avg(x.LapTime - y.LapTime) / 1e6 AS pace_gap_ms
  FROM pairs JOIN lap x ON x.session_key = pairs.session_key AND x.d = driver_a
  JOIN lap y ON y.session_key = pairs.session_key AND y.d = driver_b AND y.LapNumber = x.LapNumber
  GROUP BY ALL
)
SELECT series, year, team_id, driver_a, driver_b,
       count_if(session = 'q' AND pa < pb) AS qualifying_a_ahead, count_if(session = 'q' AND pb < pa) AS qualifying_b_ahead,
       count_if(session = 'r' AND pa < pb) AS race_a_ahead, count_if(session = 'r' AND pb < pa) AS race_b_ahead,
       any_value(pace_gap_ms) AS pace_gap_ms
FROM pairs LEFT JOIN gaps USING (series, year, team_id, driver_a, driver_b)
GROUP BY series, year, team_id, driver_a, driver_b
