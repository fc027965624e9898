-- uses: active_events
WITH marked AS (
    SELECT *, event IN ('Resumed', 'Restarted') AS is_pause,
           CASE WHEN is_pause AND gap_micros >= 0 THEN gap_micros END AS pause_micros
    FROM active_events
)
SELECT survey_name, interview__id, count(*) AS active_event_count,
       count(*) FILTER (is_pause) AS pause_count,
       coalesce(sum(pause_micros), 0) / 1e6 AS pause_duration,
       coalesce(list(pause_micros / 1e6 ORDER BY event_order) FILTER (pause_micros IS NOT NULL), [])
           AS pause_list
FROM marked
GROUP BY ALL
