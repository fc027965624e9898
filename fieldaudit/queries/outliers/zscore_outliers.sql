-- uses: numeric_answers
WITH limits AS (
    SELECT survey_name, variable_name,
           if(min(value_num) = max(value_num), min(value_num), avg(value_num)) AS mean,
           2.5 * stddev_samp(value_num) AS margin
    FROM numeric_answers
    GROUP BY ALL
)
SELECT a.*, round_even(mean - margin, 2) AS lower_limit, round_even(mean + margin, 2) AS upper_limit,
       coalesce(value_num < mean - margin, false) AS is_lower,
       coalesce(value_num > mean + margin, false) AS is_upper
FROM numeric_answers a JOIN limits USING (survey_name, variable_name)
