-- uses: item_table, questionnaire_nodes, question_catalog
SELECT i.*, answer_sequence, n_answers,
       i.node_type = 'SingleQuestion' AND NOT is_filtered_combobox
           AND cascade_from_question_id IS NULL AS is_plain_choice
FROM item_table i
JOIN questionnaire_nodes USING (survey_name, survey_version, variable_name)
JOIN question_catalog USING (survey_name, survey_version, variable_name)
