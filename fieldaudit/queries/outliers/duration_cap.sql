-- uses: item_durations
WITH extremes AS (
    SELECT survey_name, interview__id, variable_name, roster_level, answer_duration,
           magnitude > 1 AND magnitude > quantile_cont(magnitude, 0.9)
               OVER (PARTITION BY survey_name, variable_name) AS is_extreme
    FROM (SELECT *, floor(log10(answer_duration + 1)) AS magnitude FROM item_durations)
), flagged AS (
    SELECT e.*, answer_duration > q[2] + 1.5 * (q[2] - q[1]) AS is_outlier
    FROM extremes e JOIN (
        SELECT survey_name, variable_name, quantile_cont(answer_duration, [0.25, 0.75]) AS q
        FROM extremes
        WHERE NOT is_extreme
        GROUP BY ALL
    ) USING (survey_name, variable_name)
)
SELECT *, if(is_outlier,
             max(answer_duration) FILTER (NOT is_outlier) OVER (PARTITION BY survey_name, variable_name),
             answer_duration) AS capped_duration
FROM flagged
