-- uses: active_events
SELECT survey_name, interview__id, variable_name, roster_level, event_order,
       coalesce(responsible, '') AS responsible, answer,
       round_even(epoch_us(CAST(timestamp_local AS TIME)) / 1.8e9, 0) % 48 / 2 AS answer_hour
FROM active_events
WHERE event = 'AnswerSet' AND variable_name IS NOT NULL
QUALIFY event_order = max(event_order) OVER (PARTITION BY interview__id, variable_name, roster_level)
