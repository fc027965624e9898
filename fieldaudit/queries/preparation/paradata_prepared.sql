-- uses: questionnaire_nodes
WITH split AS (
    SELECT *,
           CASE WHEN regexp_matches(parameters, '(?s)\|\|.*\|\|') THEN parameters
                WHEN contains(parameters, '||') THEN parameters || '||' END AS whole,
           regexp_extract(whole, '(?s)^(.*?)\|\|(.*)\|\|(.*)$', ['param', 'answer', 'roster']) AS part,
           CASE WHEN regexp_full_match(tz_offset, '[+-]?[0-9]{2}:[0-9]{2}')
                THEN if(tz_offset[1] = '-', -1, 1)
                     * (TRY_CAST(tz_offset[-5:-4] AS INTEGER) * 60 + TRY_CAST(tz_offset[-2:] AS INTEGER))
                ELSE 0 END AS offset_minutes
    FROM (SELECT DISTINCT * FROM paradata)
), parsed AS (
    SELECT survey_name, interview__id, event_order, survey_version, event, responsible, role,
           timestamp_utc + to_minutes(offset_minutes) AS timestamp_local,
           if(whole IS NULL, parameters, part.param) AS param,
           if(whole IS NULL, NULL, part.answer) AS answer,
           if(whole IS NULL, '', part.roster) AS roster_level
    FROM split
)
SELECT e.*, n.variable_name, n.node_type, n.question_scope, n.question_sequence, n.yes_no_view
FROM parsed e
LEFT JOIN (SELECT * FROM questionnaire_nodes WHERE variable_name <> '') n
  ON n.survey_name = e.survey_name AND n.survey_version = e.survey_version
 AND n.variable_name = e.param
