-- Round number of each race within its series and season, from its first lap start.
WITH starts AS (
  SELECT session_key, series, year, event_slug, min(LapStartDate) AS first_lap_start
  FROM laps WHERE session = 'r' AND LapStartDate IS NOT NULL
  GROUP BY session_key, series, year, event_slug
)
SELECT session_key, series, year, event_slug, first_lap_start,
       CAST(row_number() OVER (PARTITION BY series, year
                               ORDER BY first_lap_start, event_slug, session_key) AS INTEGER)
         AS race_round
FROM starts
