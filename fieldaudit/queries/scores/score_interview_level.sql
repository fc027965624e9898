-- uses: unit_feature_table, tail_shares
SELECT survey_name, interview__id, responsible,
       CAST(round_even(abs(time_changed) / 600, 0) AS BIGINT) AS s__time_changed,
       CAST(round_even(total_duration / 300, 0) AS BIGINT) AS s__total_duration,
       days_from_start // 7 AS s__days_from_start,
       CAST(lower_share AS INTEGER) AS s__total_elapse_lower,
       CAST(upper_share AS INTEGER) AS s__total_elapse_upper,
       pause_duration / nullif(total_elapse, 0) AS s__pause_duration,
       pause_count / nullif(number_answered, 0) AS s__pause_count,
       number_answered AS s__number_answered, number_unanswered AS s__number_unanswered
FROM unit_feature_table JOIN tail_shares USING (survey_name, interview__id, responsible)
WHERE feature = 'elapse'
