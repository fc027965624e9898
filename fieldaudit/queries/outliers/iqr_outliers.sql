-- uses: numeric_answers
WITH first_pass AS (
    SELECT a.*, q[1] - 1.5 * (q[2] - q[1]) AS lower_fence, q[2] + 1.5 * (q[2] - q[1]) AS upper_fence,
           value_num < lower_fence AS is_lower, value_num > upper_fence AS is_upper
    FROM numeric_answers a JOIN (
        SELECT survey_name, variable_name, quantile_cont(value_num, [0.25, 0.75]) AS q
        FROM numeric_answers
        GROUP BY ALL
    ) USING (survey_name, variable_name)
)
SELECT f.*, q[1] - 1.5 * (q[2] - q[1]) AS second_lower_fence,
       is_lower OR is_upper OR value_num < second_lower_fence AS is_two_pass_outlier
FROM first_pass f JOIN (
    SELECT survey_name, variable_name, quantile_cont(value_num, [0.25, 0.75]) AS q
    FROM first_pass
    WHERE NOT is_lower AND NOT is_upper
    GROUP BY ALL
) USING (survey_name, variable_name)
