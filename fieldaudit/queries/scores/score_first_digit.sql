-- uses: item_digits, digit_divergence, unit_table
WITH counted AS (
    SELECT survey_name, responsible, if(is_flagged, 1, 0) AS flag
    FROM item_digits LEFT JOIN digit_divergence USING (survey_name, variable_name, responsible)
    QUALIFY is_flagged IS NOT NULL
         OR count(is_flagged) OVER (PARTITION BY survey_name, variable_name) = 0
)
SELECT survey_name, responsible, count(flag) AS n_items, coalesce(avg(flag), 0) AS s__first_digit
FROM (SELECT DISTINCT survey_name, responsible FROM unit_table)
LEFT JOIN counted USING (survey_name, responsible)
GROUP BY ALL
