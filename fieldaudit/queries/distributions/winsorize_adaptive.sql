-- uses: numeric_answers
WITH tries AS (
    SELECT *, unnest(range(6)) AS p
    FROM (
        SELECT survey_name, variable_name, list(value_num ORDER BY value_num) AS ascending
        FROM numeric_answers
        GROUP BY ALL
    )
), bounds AS (
    SELECT survey_name, variable_name, p, ascending[1 + len(ascending) * p // 100] AS low,
           ascending[len(ascending) - len(ascending) * p // 100] AS high
    FROM tries
    WHERE low < high OR p = 0
    QUALIFY p = max(p) OVER (PARTITION BY survey_name, variable_name)
)
SELECT a.*, CAST(p AS INTEGER) AS limit_percent, greatest(low, least(value_num, high)) AS winsorized
FROM numeric_answers a JOIN bounds USING (survey_name, variable_name)
