-- uses: numeric_answers
WITH questions AS (
    SELECT survey_name, variable_name, min(value_num) AS low, max(value_num) AS high,
           avg(value_num) AS mean, stddev_pop(value_num) AS deviation, sum(abs(value_num)) AS mass,
           quantile_cont(value_num, 0.95) AS cap
    FROM numeric_answers
    GROUP BY ALL
)
SELECT a.*, if(low = high, 0, (value_num - mean) / deviation) AS standardized,
       least(value_num, cap) AS capped,
       if(low = high, 0, 100 * (value_num - low) / (high - low)) AS rescaled,
       if(mass = 0, 0, value_num / mass) AS l1_share,
       CASE WHEN value_num > 0 THEN ln(value_num) END AS log_value
FROM numeric_answers a JOIN questions USING (survey_name, variable_name)
