-- uses: prepared_interviewing
SELECT survey_name, interview__id, coalesce(responsible, '') AS responsible,
       coalesce(variable_name, '') AS variable_name, count(*) AS answer_removed
FROM prepared_interviewing
WHERE event = 'AnswerRemoved'
GROUP BY ALL
