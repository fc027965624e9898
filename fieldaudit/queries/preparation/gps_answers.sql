-- uses: wide_cells, questionnaire_nodes
WITH parts AS (
    SELECT survey_name, interview__id, variable_name, roster_level, survey_version,
           list(number ORDER BY place) AS numbers, list(content ORDER BY place)[5] AS time_text
    FROM wide_cells JOIN questionnaire_nodes USING (survey_name, survey_version, variable_name)
    WHERE node_type = 'GpsCoordinateQuestion' AND suffix IS NOT NULL
    GROUP BY ALL
    HAVING count(content) > 0
)
SELECT * EXCLUDE (numbers, time_text), numbers[1] AS latitude, numbers[2] AS longitude,
       numbers[3] AS accuracy, numbers[4] AS altitude,
       try_strptime(time_text, '%Y-%m-%dT%H:%M:%S') AS captured_at
FROM parts
