-- uses: numeric_answers
WITH scored AS (
    SELECT *, ln(count(*) OVER question / least(count(*) OVER (question ORDER BY value_num),
                                                count(*) OVER (question ORDER BY value_num DESC)))
              AS ecod_score
    FROM numeric_answers
    WINDOW question AS (PARTITION BY survey_name, variable_name)
), thresholds AS (
    SELECT survey_name, variable_name,
           list(ecod_score ORDER BY ecod_score)[1 + (count(*) - 1) * 90 // 100] AS threshold
    FROM scored
    GROUP BY ALL
)
SELECT *, value_num < min(value_num) FILTER (NOT is_outlier) OVER question AS is_lower,
       value_num > max(value_num) FILTER (NOT is_outlier) OVER question AS is_upper
FROM (
    SELECT s.*, ecod_score > threshold AS is_outlier
    FROM scored s JOIN thresholds USING (survey_name, variable_name)
)
WINDOW question AS (PARTITION BY survey_name, variable_name)
