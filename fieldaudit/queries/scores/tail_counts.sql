-- uses: item_feature_table, answer_removals, unit_feature_table
WITH observations AS (
    SELECT 'hour' AS feature, survey_name, interview__id, '' AS question, answer_hour AS observed,
           11 AS percentage, 0 AS min_rows, 1 AS min_distinct
    FROM item_feature_table
    UNION ALL SELECT 'changed', survey_name, interview__id, variable_name, answer_changed, 10, 100, 1
    FROM item_feature_table
    UNION ALL SELECT 'selected', survey_name, interview__id, variable_name, answer_selected, 10, 100, 3
    FROM item_feature_table
    UNION ALL SELECT 'duration', survey_name, interview__id, variable_name, answer_duration, 10, 100, 3
    FROM item_feature_table
    UNION ALL SELECT 'removed', survey_name, interview__id, variable_name, answer_removed, 10, 100, 1
    FROM answer_removals
    UNION ALL SELECT 'elapse', survey_name, interview__id, '', round_even(total_elapse / 300, 0), 11, 0, 1
    FROM unit_feature_table
), counted AS (
    SELECT *, count(*) OVER peers AS n,
           count(*) OVER peers > min_rows AND count(DISTINCT observed) OVER peers >= min_distinct
               AS is_assessed,
           count(*) OVER (peers ORDER BY observed) AS at_most,
           count(*) OVER (peers ORDER BY observed DESC) AS at_least
    FROM observations
    WHERE observed IS NOT NULL
    WINDOW peers AS (PARTITION BY feature, survey_name, question)
)
SELECT *, rank() OVER (
              PARTITION BY feature, survey_name, question ORDER BY least(at_most, at_least) DESC
          ) - 1 AS more_central
FROM counted
