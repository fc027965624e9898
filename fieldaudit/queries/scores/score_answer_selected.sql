-- uses: tail_shares
SELECT survey_name, interview__id, responsible,
       coalesce(lower_share, 0) AS s__answer_selected_lower,
       coalesce(upper_share, 0) AS s__answer_selected_upper
FROM tail_shares
WHERE feature = 'selected'
