-- uses: item_table, item_durations, answer_changes, answer_sequence_jumps, item_comments
-- uses: item_digits, item_choices
SELECT survey_name, interview__id, variable_name, roster_level, i.responsible, answer_hour,
       answer_duration, comment_duration, answer_changed, sequence_jump, comment_count,
       comment_length, numeric_response, first_digit, last_digit, first_decimal, string_length,
       answer_position, answer_selected, latitude, longitude, accuracy
FROM item_table i
LEFT JOIN item_durations USING (survey_name, interview__id, variable_name, roster_level)
LEFT JOIN answer_changes USING (survey_name, interview__id, variable_name, roster_level)
LEFT JOIN answer_sequence_jumps USING (survey_name, interview__id, variable_name, roster_level)
LEFT JOIN item_comments USING (survey_name, interview__id, variable_name, roster_level)
LEFT JOIN item_digits USING (survey_name, interview__id, variable_name, roster_level)
LEFT JOIN item_choices USING (survey_name, interview__id, variable_name, roster_level)
