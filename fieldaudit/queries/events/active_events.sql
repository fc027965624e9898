-- uses: prepared_interviewing
SELECT *, epoch_us(timestamp_local)
          - lag(epoch_us(timestamp_local)) OVER (PARTITION BY interview__id ORDER BY event_order)
          AS gap_micros
FROM prepared_interviewing
WHERE event IN ('InterviewCreated', 'AnswerSet', 'AnswerRemoved', 'CommentSet', 'Resumed', 'Restarted')
  AND coalesce(question_scope, 0) = 0
