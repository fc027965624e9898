-- uses: item_table, questionnaire_nodes
WITH numerals AS (
    SELECT *, regexp_extract(value_text, '^-?0*([0-9]+)\.?([0-9]*)$', ['whole', 'fraction']) AS part
    FROM item_table
    WHERE node_type = 'NumericQuestion' AND value_num IS NOT NULL
)
SELECT survey_name, interview__id, variable_name, roster_level, responsible,
       value_num AS numeric_response,
       CAST(part.whole[1] AS INTEGER) AS first_digit,
       CASE WHEN value_num > 0 AND first_digit > 0 THEN CAST(part.whole[-1] AS INTEGER)
       END AS last_digit,
       CASE WHEN NOT is_integer THEN CAST((part.fraction || '00')[:2] AS INTEGER) END AS first_decimal
FROM numerals JOIN questionnaire_nodes USING (survey_name, survey_version, variable_name)
