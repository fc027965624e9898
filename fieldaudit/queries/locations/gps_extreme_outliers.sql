-- uses: gps_points
WITH marked AS (
    SELECT *, latitude = 0 AND longitude = 0 AS is_zero FROM gps_points
), centres AS (
    SELECT survey_name, is_zero, median(DISTINCT x) AS centre_x, median(DISTINCT y) AS centre_y,
           median(DISTINCT z) AS centre_z
    FROM marked
    WHERE NOT is_zero
    GROUP BY ALL
), measured AS (
    SELECT survey_name, interview__id, variable_name, roster_level, is_zero,
           sqrt((x - centre_x) ** 2 + (y - centre_y) ** 2 + (z - centre_z) ** 2) AS distance_km
    FROM marked LEFT JOIN centres USING (survey_name, is_zero)
)
SELECT m.*, q[2] + 3.5 * (q[2] - q[1]) AS threshold_km,
       is_zero OR distance_km > threshold_km AS is_extreme
FROM measured m JOIN (
    SELECT survey_name, is_zero, quantile_cont(distance_km, [0.5, 0.75]) AS q FROM measured GROUP BY ALL
) USING (survey_name, is_zero)
