-- uses: tail_counts, unit_table
WITH flagged AS (
    SELECT *, is_assessed AND more_central > (n - 1) * (100 - percentage) // 100 AS is_outlier,
           rank() OVER (
               PARTITION BY feature, survey_name, question ORDER BY at_most + at_least DESC, observed
           ) AS frequency_rank
    FROM tail_counts
    WHERE is_assessed OR feature <> 'selected'
), sided AS (
    SELECT feature, interview__id,
           observed < min(observed) FILTER (NOT is_outlier) OVER peers AS is_lower,
           observed > max(observed) FILTER (NOT is_outlier) OVER peers AS is_upper,
           is_outlier AND (feature <> 'hour'
               OR frequency_rank > min(frequency_rank) FILTER (NOT is_outlier) OVER peers) AS is_flagged
    FROM flagged
    WINDOW peers AS (PARTITION BY feature, survey_name, question)
), shares AS (
    SELECT feature, interview__id, avg(CAST(is_flagged AS INTEGER)) AS flagged_share,
           avg(CAST(is_lower AS INTEGER)) AS lower_share, avg(CAST(is_upper AS INTEGER)) AS upper_share
    FROM sided
    GROUP BY ALL
)
SELECT *
FROM (
    SELECT survey_name, interview__id, responsible,
           unnest(['hour', 'changed', 'selected', 'duration', 'removed', 'elapse']) AS feature
    FROM unit_table
)
LEFT JOIN shares USING (feature, interview__id)
