-- uses: item_table
SELECT survey_name, interview__id, variable_name, roster_level, latitude, longitude, accuracy,
       6371 * cos(radians(latitude)) * cos(radians(longitude)) AS x,
       6371 * cos(radians(latitude)) * sin(radians(longitude)) AS y,
       6371 * sin(radians(latitude)) AS z
FROM item_table
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
