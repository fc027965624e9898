-- uses: item_feature_table
WITH cells AS (
    UNPIVOT (
        SELECT survey_name, interview__id, variable_name, roster_level, responsible,
               CAST(COLUMNS(* EXCLUDE (survey_name, interview__id, variable_name, roster_level, responsible))
                    AS DOUBLE)
        FROM item_feature_table
    )
    ON COLUMNS(* EXCLUDE (survey_name, interview__id, variable_name, roster_level, responsible))
    INTO NAME feature_name VALUE cell
), usable AS (
    SELECT survey_name, feature_name, variable_name, count(*) >= 100 AND count(DISTINCT cell) >= 3 AS is_kept
    FROM cells
    GROUP BY ALL
)
SELECT survey_name, feature_name, interview__id, roster_level, responsible,
       coalesce(list(variable_name ORDER BY variable_name) FILTER (is_kept), []) AS variable_names,
       coalesce(list(cell ORDER BY variable_name) FILTER (is_kept), []) AS cell_values
FROM cells JOIN usable USING (survey_name, feature_name, variable_name)
GROUP BY ALL
