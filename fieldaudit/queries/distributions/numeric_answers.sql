-- uses: scalar_answers
SELECT survey_name, interview__id, variable_name, roster_level, value_num
FROM scalar_answers
WHERE node_type = 'NumericQuestion' AND value_num IS NOT NULL
