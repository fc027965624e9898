-- uses: active_events
WITH pairs AS (
    SELECT *, coalesce(answer, '') AS later,
           lag(coalesce(answer, '')) OVER (
               PARTITION BY interview__id, variable_name, roster_level ORDER BY event_order
           ) AS earlier
    FROM active_events
    WHERE event = 'AnswerSet' AND variable_name IS NOT NULL
)
SELECT survey_name, interview__id, variable_name, roster_level, count(*) AS times_set,
       count(*) FILTER (earlier IS NOT NULL AND NOT CASE
           WHEN node_type = 'TextListQuestion'
               THEN list_has_all(string_split(later, '|'), string_split(earlier, '|'))
           WHEN NOT yes_no_view
               THEN list_has_all(string_split(replace(later, ', ', '|'), '|'),
                                 string_split(replace(earlier, ', ', '|'), '|'))
           WHEN yes_no_view
               THEN list_has_all(string_split(split_part(later, '|', 1) || ', ', ', '),
                                 string_split(split_part(earlier, '|', 1), ', '))
                AND list_has_all(string_split(split_part(later, '|', 2) || ', ', ', '),
                                 string_split(split_part(earlier, '|', 2), ', '))
           WHEN node_type = 'MultyOptionsQuestion' THEN true
           ELSE earlier = later
       END) AS answer_changed
FROM pairs
GROUP BY ALL
