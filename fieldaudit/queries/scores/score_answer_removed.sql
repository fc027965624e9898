-- uses: tail_shares
SELECT survey_name, interview__id, responsible, coalesce(flagged_share, 0) AS s__answer_removed
FROM tail_shares
WHERE feature = 'removed'
