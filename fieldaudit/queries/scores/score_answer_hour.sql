-- uses: tail_shares
SELECT survey_name, interview__id, responsible, flagged_share AS s__answer_hour_set
FROM tail_shares
WHERE feature = 'hour'
