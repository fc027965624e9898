-- uses: feature_pivot
SELECT survey_name, column_name, count(cell) AS n_filled, count(DISTINCT cell) AS n_distinct,
       n_filled >= 100 AND n_distinct >= 3 AS is_kept, n_distinct <= 1 AS is_constant
FROM feature_pivot UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (age, wage, rooms, income, food_spend, net_transfers, loan_count,
                             plot_count, plot_area, harvest_kg)
)
GROUP BY survey_name, column_name
