-- uses: document_nodes
SELECT survey_name, survey_version, qnr_seq, node ->> '/$type' AS node_type, parents,
       CAST(CASE WHEN question_scope = 0 THEN count(*) FILTER (question_scope = 0)
                OVER (PARTITION BY survey_name, survey_version ORDER BY qnr_seq)
            END AS INTEGER) AS question_sequence,
       node ->> 'VariableName' AS variable_name,
       node ->> 'Title' AS title,
       node ->> 'QuestionText' AS question_text,
       question_scope,
       CAST(node ->> 'IsRoster' AS BOOLEAN) AS is_roster,
       CAST(node ->> 'IsInteger' AS BOOLEAN) AS is_integer,
       CAST(node ->> 'YesNoView' AS BOOLEAN) AS yes_no_view,
       CAST(node ->> 'IsFilteredCombobox' AS BOOLEAN) AS is_filtered_combobox,
       node ->> 'CascadeFromQuestionId' AS cascade_from_question_id,
       node ->> 'CategoriesId' AS categories_id
FROM (SELECT *, CAST(node ->> 'QuestionScope' AS INTEGER) AS question_scope FROM document_nodes)
