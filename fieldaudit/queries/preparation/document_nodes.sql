WITH RECURSIVE tree AS (
    SELECT survey_name, survey_version, CAST(document_json AS JSON) AS node,
           CAST([] AS BIGINT[]) AS place, CAST([] AS VARCHAR[]) AS titles
    FROM questionnaires
    WHERE json_valid(document_json)
    UNION ALL
    SELECT survey_name, survey_version, child, list_append(place, number),
           CASE WHEN len(place) = 0 THEN titles
                ELSE list_append(titles, coalesce(node ->> 'Title', '')) END
    FROM (
        SELECT *, unnest(json_extract(node, '$.Children[*]')) AS child,
               generate_subscripts(json_extract(node, '$.Children[*]'), 1) AS number
        FROM tree
    )
)
SELECT survey_name, survey_version, node,
       ltrim(coalesce(array_to_string(titles, ' > '), ''), ' >') AS parents,
       CAST(row_number() OVER (PARTITION BY survey_name, survey_version ORDER BY place) - 1
            AS INTEGER) AS qnr_seq
FROM tree
WHERE len(place) > 0 AND list_contains(json_keys(node), '$type')
