-- Official Grand Prix events of the calendar with their event slugs.
SELECT DISTINCT series, year, RoundNumber AS round_number, EventName AS event_name,
       EventFormat AS event_format, EventDate AS event_date,
       regexp_replace(lower(EventName), '[ /-]', '_', 'g') AS event_slug
FROM race_calendar
WHERE EventFormat = 'conventional' AND EventName LIKE '%Grand Prix%'
  AND lower(EventName) NOT LIKE '%testing%' AND lower(EventName) NOT LIKE '%sprint%'
