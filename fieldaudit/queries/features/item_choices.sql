-- uses: described_items
SELECT survey_name, interview__id, variable_name, roster_level, responsible,
       CASE WHEN node_type = 'TextQuestion' THEN CAST(length(value_text) AS INTEGER)
       END AS string_length,
       CASE WHEN is_plain_choice AND n_answers > 2 THEN round_even(
           1000 * (list_position(CAST(answer_sequence AS DOUBLE[]), value_num) - 1) / (n_answers - 1), 0
       ) / 1000 END AS answer_position,
       CASE WHEN node_type = 'MultyOptionsQuestion' THEN len(value_list) / n_answers
       END AS answer_selected
FROM described_items
WHERE node_type IN ('TextQuestion', 'SingleQuestion', 'MultyOptionsQuestion')
