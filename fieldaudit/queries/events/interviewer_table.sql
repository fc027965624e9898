-- uses: active_events
SELECT survey_name, responsible, count(DISTINCT interview__id) AS n_units,
       min(timestamp_local) AS first_active, max(timestamp_local) AS last_active
FROM active_events
WHERE responsible <> ''
GROUP BY ALL
