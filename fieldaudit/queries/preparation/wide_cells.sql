WITH wide_rows AS (
    SELECT DISTINCT '' AS roster_level, to_json(t) AS cells FROM households t
    UNION ALL SELECT DISTINCT members__id, to_json(t) FROM household_members t
    UNION ALL SELECT DISTINCT plots__id, to_json(t) FROM farm_plots t
    UNION ALL SELECT DISTINCT plots__id || ',' || crops__id, to_json(t) FROM plot_crops t
), keyed AS (
    SELECT cells ->> 'survey_name' AS survey_name, cells ->> 'survey_version' AS survey_version,
           cells ->> 'interview__id' AS interview__id, roster_level,
           json_keys(cells) AS headings, cells ->> '$.*' AS texts
    FROM wide_rows
), melted AS (
    SELECT survey_name, survey_version, interview__id, roster_level,
           unnest(headings) AS column_name, generate_subscripts(headings, 1) AS place,
           unnest(texts) AS cell
    FROM keyed
)
SELECT *,
       regexp_replace(column_name, '__[^_]*$', '') AS variable_name,
       nullif(regexp_extract(column_name, '__([^_]*)$', 1), '') AS suffix,
       coalesce(cell IN ('-999999999', '##N/A##'), false) AS is_sentinel,
       CASE WHEN cell <> '' AND NOT is_sentinel THEN cell END AS content,
       CASE WHEN regexp_full_match(content, '-?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(content AS DOUBLE) END AS number
FROM melted
WHERE column_name NOT IN ('sssys_irnd', 'survey_name', 'survey_version')
