-- uses: questionnaire_nodes, paradata_prepared, microdata_long
WITH kept AS (
    SELECT 'paradata_prepared' AS table_name, survey_name, survey_version, interview__id
    FROM paradata_prepared
    UNION ALL SELECT 'microdata_long', survey_name, survey_version, interview__id FROM microdata_long
    UNION ALL SELECT 'questionnaire_nodes', survey_name, survey_version, NULL FROM questionnaire_nodes
), changed AS (
    SELECT DISTINCT survey_name, survey_version, true AS is_changed
    FROM paradata
    WHERE received_at >= TIMESTAMP '2024-04-15'
)
SELECT table_name, survey_name, survey_version, count(*) AS n_rows,
       count(DISTINCT interview__id) AS n_interviews, count(is_changed) > 0 AS was_reloaded
FROM kept LEFT JOIN changed USING (survey_name, survey_version)
GROUP BY ALL
