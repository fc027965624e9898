-- uses: last_answers, active_events
SELECT survey_name, interview__id, variable_name, roster_level,
       lag(variable_name) OVER interview AS previous_variable,
       coalesce(lag(answer) OVER interview, '') AS previous_answer,
       coalesce(lag(roster_level) OVER interview, '') AS previous_roster,
       question_sequence - lag(question_sequence) OVER interview - 1 AS sequence_jump
FROM active_events SEMI JOIN last_answers USING (interview__id, event_order)
WINDOW interview AS (PARTITION BY interview__id ORDER BY event_order)
