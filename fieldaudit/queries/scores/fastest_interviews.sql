-- uses: score_answer_duration
SELECT survey_name, CAST(row_number() OVER (
           PARTITION BY survey_name ORDER BY s__answer_duration_lower DESC, interview__id, responsible
       ) AS INTEGER) AS speed_rank,
       interview__id, responsible, s__answer_duration_lower
FROM score_answer_duration
QUALIFY speed_rank <= 20
