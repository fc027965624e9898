-- uses: active_events
SELECT survey_name, interview__id, variable_name, roster_level,
       sum(if(gap_micros >= 0 AND event IN ('AnswerSet', 'AnswerRemoved'), gap_micros, 0)) / 1e6
           AS answer_duration,
       sum(if(gap_micros >= 0 AND event = 'CommentSet', gap_micros, 0)) / 1e6 AS comment_duration
FROM active_events
WHERE variable_name IS NOT NULL
GROUP BY ALL
