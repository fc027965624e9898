-- uses: scalar_answers, multi_select_answers, list_answers, gps_answers, question_catalog
WITH answers AS (
    SELECT * EXCLUDE (node_type) FROM scalar_answers
    UNION ALL BY NAME SELECT *, CAST(codes AS VARCHAR[]) AS entries FROM multi_select_answers
    UNION ALL BY NAME SELECT * EXCLUDE (node_type) FROM list_answers
    UNION ALL BY NAME SELECT * FROM gps_answers
)
SELECT survey_name, interview__id, variable_name, roster_level, survey_version, node_type, qnr_seq,
       n_answers, coalesce(is_unanswered, false) AS is_unanswered, value_text, value_num,
       entries AS value_list, latitude, longitude, accuracy
FROM answers LEFT JOIN question_catalog USING (survey_name, survey_version, variable_name)
