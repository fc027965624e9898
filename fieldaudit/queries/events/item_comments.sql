-- uses: prepared_interviewing
SELECT survey_name, interview__id, variable_name, roster_level, count(*) AS comment_count,
       CAST(sum(length(coalesce(answer, ''))) AS BIGINT) AS comment_length
FROM prepared_interviewing
WHERE event = 'CommentSet' AND variable_name IS NOT NULL
GROUP BY ALL
