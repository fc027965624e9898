-- uses: unit_table, interview_timing, interview_pauses, item_table
WITH counted AS (
    SELECT interview__id, count(*) FILTER (NOT is_unanswered) AS answered,
           count(*) FILTER (is_unanswered) AS unanswered
    FROM item_table
    WHERE node_type IS DISTINCT FROM 'Variable'
    GROUP BY ALL
)
SELECT survey_name, interview__id, responsible, survey_version, total_duration, total_elapse,
       time_changed, days_from_start, pause_count, pause_duration,
       coalesce(answered, 0) AS number_answered, coalesce(unanswered, 0) AS number_unanswered
FROM unit_table
JOIN interview_timing USING (survey_name, interview__id)
JOIN interview_pauses USING (survey_name, interview__id)
LEFT JOIN counted USING (interview__id)
