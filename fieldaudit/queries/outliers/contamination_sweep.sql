-- uses: tail_counts
WITH levels AS (
    SELECT *, unnest([1, 2, 5, 10, 11, 12, 15, 20]) AS level
    FROM tail_counts
    WHERE feature = 'duration' AND is_assessed
), flagged AS (
    SELECT *, more_central > (n - 1) * (100 - level) // 100 AS is_outlier FROM levels
)
SELECT survey_name, question AS variable_name, level AS contamination_percent, count(*) AS n_items,
       count(*) FILTER (is_outlier AND at_most < at_least) AS n_lower,
       count(*) FILTER (is_outlier AND at_most > at_least) AS n_upper,
       count(DISTINCT interview__id) FILTER (is_outlier) AS n_interviews,
       min(observed) FILTER (NOT is_outlier) AS shortest_normal,
       max(observed) FILTER (NOT is_outlier) AS longest_normal
FROM flagged
GROUP BY ALL
