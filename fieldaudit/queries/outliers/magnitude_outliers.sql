-- uses: numeric_answers
WITH sized AS (
    SELECT * EXCLUDE (low),
           CAST(floor(log10(if(low <= 0, value_num + abs(low) + 1, value_num))) AS INTEGER) AS magnitude
    FROM (
        SELECT *, min(value_num) OVER (PARTITION BY survey_name, variable_name) AS low
        FROM numeric_answers
    )
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY survey_name, variable_name, magnitude) AS alike FROM sized
)
SELECT * EXCLUDE (alike),
       greatest(first_value(magnitude) OVER (question ORDER BY alike DESC, magnitude), 1)
           AS usual_magnitude,
       abs(magnitude - usual_magnitude) > 3 AS is_far,
       alike * 50 <= count(*) OVER question AS is_rare,
       is_far OR is_rare AS is_outlier
FROM counted
WINDOW question AS (PARTITION BY survey_name, variable_name)
