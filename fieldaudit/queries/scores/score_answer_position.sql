-- uses: choice_entropy, unit_table
WITH counted AS (
    SELECT survey_name, responsible, if(is_flagged, 1, 0) AS flag
    FROM choice_entropy
    WHERE kind = 'position'
    QUALIFY is_flagged IS NOT NULL
         OR count(is_flagged) OVER (PARTITION BY survey_name, variable_name) = 0
)
SELECT survey_name, responsible, count(flag) AS n_variables,
       coalesce(avg(flag), 0) AS s__answer_position
FROM (SELECT DISTINCT survey_name, responsible FROM unit_table)
LEFT JOIN counted USING (survey_name, responsible)
GROUP BY ALL
