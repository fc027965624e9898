-- uses: prepared_interviewing
SELECT survey_name, interview__id, event_order, event, responsible
FROM prepared_interviewing
WHERE interview__id IN (
    SELECT interview__id FROM prepared_interviewing WHERE variable_name = 'consent' AND answer = '1'
)
