-- uses: item_digits
SELECT survey_name, variable_name, count(*) AS n_items,
       count(DISTINCT numeric_response) AS n_distinct,
       min(numeric_response) AS min_value, max(numeric_response) AS max_value,
       n_items > 100 AND n_distinct >= 3 AS passes_frequency,
       CAST(floor(log10(if(max_value = 0, 1, abs(max_value))))
            - floor(log10(if(min_value = 0, 1, abs(min_value)))) AS INTEGER) AS magnitude_span,
       magnitude_span >= 3 AS passes_magnitude
FROM item_digits
GROUP BY survey_name, variable_name
