-- uses: microdata_long, last_answers
SELECT survey_name, interview__id, variable_name, roster_level, survey_version, responsible,
       answer_hour, node_type, is_unanswered, value_text, value_num, value_list, latitude,
       longitude, accuracy
FROM microdata_long JOIN last_answers USING (survey_name, interview__id, variable_name, roster_level)
