-- uses: unit_table, active_events, interviewing_events, interview_pauses, translation_positions
WITH held AS (
    SELECT interview__id, arg_min(timestamp_local, event_order) AS started_at,
           arg_max(timestamp_local, event_order) AS ended_at,
           count(DISTINCT CAST(timestamp_local AS DATE)) AS active_days
    FROM active_events
    GROUP BY ALL
), early AS (
    SELECT interview__id, bool_or(event = 'Completed') AS is_completed,
           count(*) FILTER (event = 'AnswerSet') AS answers_before
    FROM interviewing_events
    GROUP BY ALL
), whole AS (
    SELECT interview__id,
           arg_min(event, event_order)
               FILTER (event IN ('RejectedBySupervisor', 'OpenedBySupervisor', 'RejectedByHQ', 'OpenedByHQ'))
               AS cut_off_event,
           count(DISTINCT event_order) FILTER (event = 'AnswerSet' AND role = 1) AS answers
    FROM paradata
    GROUP BY ALL
)
SELECT survey_name, interview__id, responsible, started_at, ended_at, active_days, pause_list,
       positions AS translation_positions, cut_off_event, is_completed, answers_before,
       answers - answers_before AS answers_after
FROM unit_table
JOIN held USING (interview__id)
JOIN early USING (interview__id)
JOIN whole USING (interview__id)
JOIN interview_pauses USING (survey_name, interview__id)
LEFT JOIN translation_positions USING (survey_name, interview__id)
