-- uses: document_nodes, questionnaire_nodes
WITH lists AS (
    SELECT categories_id, list(option_code ORDER BY row_position) AS codes
    FROM answer_categories
    GROUP BY ALL
)
SELECT survey_name, survey_version, qnr_seq, variable_name, node_type,
       coalesce(codes, nullif(CAST(node ->> '$.Answers[*].AnswerValue' AS INTEGER[]), []))
           AS answer_sequence,
       CAST(len(answer_sequence) AS INTEGER) AS n_answers,
       coalesce(node ->> 'LinkedToRosterId', node ->> 'LinkedToQuestionId') IS NOT NULL AS is_linked,
       string_split(parents, ' > ') AS parent_titles
FROM questionnaire_nodes
JOIN document_nodes USING (survey_name, survey_version, qnr_seq, parents)
LEFT JOIN lists USING (categories_id)
WHERE variable_name <> ''
