-- uses: wide_cells, questionnaire_nodes
SELECT survey_name, interview__id, variable_name, roster_level, survey_version, node_type,
       is_sentinel AS is_unanswered, content AS value_text,
       CASE WHEN node_type IN ('NumericQuestion', 'SingleQuestion') THEN number END AS value_num
FROM wide_cells LEFT JOIN questionnaire_nodes USING (survey_name, survey_version, variable_name)
WHERE NOT contains(column_name, '__') AND cell <> ''
  AND coalesce(node_type, '')
      NOT IN ('MultyOptionsQuestion', 'TextListQuestion', 'GpsCoordinateQuestion')
