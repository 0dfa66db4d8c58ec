-- Race entries, classified finishes, retirements and the most frequent retirement cause per series, season and team.
WITH rl AS (
  SELECT session_key, max(collected_at) AS collected_at FROM session_results GROUP BY session_key
), cur AS (
  SELECT DISTINCT r.* FROM session_results r JOIN rl USING (session_key, collected_at) WHERE r.session = 'r'
), totals AS (
  SELECT series, year, TeamName AS team, count(*) AS entries,
         count(*) FILTER (WHERE regexp_matches(ClassifiedPosition, '^[0-9]+$')) AS classified,
         count(*) FILTER (WHERE ClassifiedPosition = 'R') AS retirements
  FROM cur GROUP BY series, year, TeamName
), causes AS (
  SELECT series, year, TeamName AS team, Status, count(*) AS n
  FROM cur WHERE ClassifiedPosition = 'R' GROUP BY series, year, TeamName, Status
), top AS (
  SELECT series, year, team, Status FROM (
    SELECT *, row_number() OVER (PARTITION BY series, year, team ORDER BY n DESC, Status) AS k FROM causes
  ) WHERE k = 1
)
SELECT t.series, t.year, t.team, t.entries, t.classified, t.retirements,
       t.retirements / t.entries AS retirement_share, p.Status AS top_retirement_cause
FROM totals t LEFT JOIN top p USING (series, year, team)
