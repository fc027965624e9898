-- uses: ecod_outliers
WITH scaled AS (
    SELECT survey_name, interview__id, variable_name, roster_level,
           coalesce((ecod_score - min(ecod_score) OVER question)
                    / nullif(max(ecod_score) OVER question - min(ecod_score) OVER question, 0), 0)
               AS scaled_score,
           row_number() OVER (question ORDER BY interview__id, roster_level) AS place
    FROM ecod_outliers
    WINDOW question AS (PARTITION BY survey_name, variable_name)
), widths AS (
    SELECT survey_name, variable_name, count(*) AS n,
           CAST(round_even(count(*) * stddev_pop(scaled_score), 0) AS BIGINT) // 2 AS half
    FROM scaled
    GROUP BY ALL
), medians AS (
    SELECT survey_name, variable_name, place, n, median(coalesce(scaled_score, 0)) OVER (
               PARTITION BY survey_name, variable_name ORDER BY place
               ROWS BETWEEN half PRECEDING AND half FOLLOWING
           ) AS running
    FROM (SELECT *, unnest(range(1 - half, n + half + 1)) AS place FROM widths)
    LEFT JOIN scaled USING (survey_name, variable_name, place)
), thresholds AS (
    SELECT survey_name, variable_name, max(running) AS threshold
    FROM medians
    WHERE place BETWEEN 1 AND n
    GROUP BY ALL
)
SELECT * EXCLUDE (place), scaled_score > threshold AS is_outlier
FROM scaled JOIN thresholds USING (survey_name, variable_name)
