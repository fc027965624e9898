-- uses: multi_answer_entropy, unit_table
SELECT survey_name, responsible, count(is_flagged) AS n_variables,
       coalesce(avg(CAST(is_flagged AS INTEGER)), 0) AS s__multi_option_question
FROM (SELECT DISTINCT survey_name, responsible FROM unit_table)
LEFT JOIN multi_answer_entropy USING (survey_name, responsible)
GROUP BY ALL
