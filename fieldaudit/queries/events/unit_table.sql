-- uses: active_events
SELECT *, count(*) OVER (PARTITION BY survey_name, responsible) AS interviewer_units
FROM (
    SELECT DISTINCT survey_name, interview__id, responsible, survey_version
    FROM active_events
    WHERE responsible <> ''
)
