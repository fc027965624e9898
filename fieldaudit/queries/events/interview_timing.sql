-- uses: active_events
WITH dated AS (
    SELECT *, epoch_us(timestamp_local) AS micros,
           min(epoch_us(timestamp_local)) FILTER (event = 'AnswerSet')
               OVER (PARTITION BY survey_name) AS survey_start
    FROM active_events
)
SELECT survey_name, interview__id,
       sum(if(event <> 'InterviewCreated' AND gap_micros >= 0 AND gap_micros < 1800e6, gap_micros, 0))
           / 1e6 AS total_duration,
       (max(micros) - min(micros)) / 1e6 AS total_elapse,
       sum(if(gap_micros < -180e6, gap_micros, 0)) / 1e6 AS time_changed,
       CAST(min(abs(floor((micros - survey_start) / 86400e6))) AS INTEGER) AS days_from_start
FROM dated
GROUP BY ALL
