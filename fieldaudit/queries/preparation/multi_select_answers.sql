-- uses: wide_cells, question_catalog
SELECT survey_name, interview__id, variable_name, roster_level, survey_version,
       list(TRY_CAST(replace(suffix, 'n', '-') AS INTEGER) ORDER BY place) AS codes
FROM wide_cells JOIN question_catalog USING (survey_name, survey_version, variable_name)
WHERE node_type = 'MultyOptionsQuestion' AND NOT is_linked AND suffix IS NOT NULL AND number > 0
GROUP BY ALL
