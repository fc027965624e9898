-- uses: interviewing_events
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY interview__id ORDER BY event_order) AS number,
           count(*) OVER (PARTITION BY interview__id) AS n_events
    FROM interviewing_events
    WHERE event IN ('AnswerSet', 'TranslationSwitched')
)
SELECT survey_name, interview__id, n_events,
       coalesce(list(number / n_events ORDER BY number) FILTER (event = 'TranslationSwitched'), [])
           AS positions
FROM numbered
GROUP BY ALL
