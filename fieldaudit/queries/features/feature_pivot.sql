-- uses: item_digits
SELECT *
FROM (
    PIVOT item_digits
    ON variable_name IN ('age', 'wage', 'rooms', 'income', 'food_spend', 'net_transfers',
                         'loan_count', 'plot_count', 'plot_area', 'harvest_kg')
    USING avg(numeric_response)
    GROUP BY survey_name, interview__id, roster_level, responsible
)
WHERE coalesce(age, wage, rooms, income, food_spend, net_transfers, loan_count, plot_count,
               plot_area, harvest_kg) IS NOT NULL
