-- uses: item_digits
WITH flagged AS (
    SELECT survey_name, interview__id, variable_name, roster_level, responsible, numeric_response,
           numeric_response NOT BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1])
               AS was_flagged
    FROM item_digits JOIN (
        SELECT survey_name, variable_name, responsible,
               quantile_cont(numeric_response, [0.25, 0.75]) AS q
        FROM item_digits
        GROUP BY ALL
    ) USING (survey_name, variable_name, responsible)
)
SELECT *, bool_and(was_flagged) OVER same_value
          AND 10 * count(DISTINCT responsible) OVER same_value
              < 3 * count(DISTINCT responsible) OVER (PARTITION BY survey_name, variable_name)
          AS is_flagged
FROM flagged
WINDOW same_value AS (PARTITION BY survey_name, variable_name, numeric_response)
